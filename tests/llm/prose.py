"""Generate test text in synthetic languages."""

from __future__ import annotations

from random import Random

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

SYLLABLES = {
    "ka": "ka ki ku ta to mi mo na ri sa shi yo".split(),
    "or": "or gru dak mog zug ush nar bur thr ak gol rz".split(),
    "él": "él lié vè ou ain elle eau lu çe ré fé ien".split(),
}


def generate_words(rng: Random, n_words: int, language: str = "ka") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    ]


def prose(rng: Random, n_words: int, language: str = "ka") -> str:
    return " ".join(generate_words(rng, n_words, language)).capitalize() + "."

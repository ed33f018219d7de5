"""Tests for CDC envelope encoding, decoding and routing. All messages, including malformed ones, are synthetic."""

from rowtide.functions.routing import key_hash, partition_for
from rowtide.operators import envelopes
from rowtide.schemas import USER_CHANGES_SCHEMA
from tests.rows import make_change, frame, values


def collect_column_by_message(spark, transform, cases: dict, column: str) -> dict:
    """Apply ``transform`` to the messages (the keys of ``cases``) and map each one to its ``column`` value."""
    messages_df = frame(
        spark.newSession(), "msg_value string", [(message,) for message in cases]
    )
    return dict(values(transform(messages_df).selectExpr("msg_value", column)))


def test_classifies_envelope_defects(spark):
    after = '"after":{"userId":"a"}'
    cases = {
        f'{{"op":"c",{after}}}': None,
        f' {{ {after} ,\t"o\\u0070" : "c", "before": null, "timestamp": null }} ': None,
        '{"op":"d","before":{"userId":""}}': None,
        None: "malformed",
        "": "malformed",
        "null": "malformed",
        f'[{{"op":"c",{after}}}]': "malformed",
        f'{{"op":"c",{after}': "malformed",
        f'{{"op":"c",{after}}} junk': "malformed",
        f'{{"op":"c",{after}}},0]': "malformed",
        f'{{"op":"c",{after}}},{{}}': "malformed",
        "{'op':'c'}": "malformed",
        f'{{"op":1,{after}}}': "malformed",
        f'{{"op":"c",{after},"before":"{{}}"}}': "malformed",
        f'{{"op":"c",{after},"timestamp":""}}': "malformed",
        f'{{"op":"c",{after},"timestamp":"2025-05-12T18:00:00"}}': "malformed",
        f'{{"op":"c",{after},"timestamp":"2025-02-30T18:00:00Z"}}': "malformed",
        f'{{"op":"c",{after},"timestamp":99999999999999999999}}': "malformed",
        '{"op":"c","after":{"userId":true}}': "malformed",
        '{"op":"c","after":{"userId":1.5}}': "malformed",
        '{"op":"c","after":{"userId":"a","createdTimestamp":"2025-05-12T18:00:00Z"}}': "malformed",
        f'{{"op":"x",{after},"Timestamp":null}}': "unknown_field",
        f'{{"op":"c",{after},"before":{{"tier":null}}}}': "unknown_field",
        f'{{"op":"c",{after},"meta":{{"k":1,"k":2}}}}': "unknown_field",
        f'{{"op":"c",{after},"timestamp":1700000000000.0}}': "malformed",
        f'{{"op":"c",{after},"timestamp":1.7e12}}': "malformed",
        '{"op":"c","after":{"userId":"a","createdTimestamp":5.0}}': "malformed",
        f'{{"op":"c",{after},"timestamp":"2025-05-12T18:00:00.000Z"}}': None,
        f'{{"op":"C",{after}}}': "bad_op",
        "{}": "bad_op",
        '{"op":"c"}': "no_image",
        '{"op":"u","before":{"userId":"a"},"after":{}}': "null_key",
    }
    assert (
        collect_column_by_message(
            spark,
            lambda df: envelopes.decode(df).withColumn("d", envelopes.defect()),
            cases,
            "d",
        )
        == cases
    )


def test_decodes_all_timestamp_formats_to_epoch_millis(spark):
    cases = {
        '{"timestamp":1700000000123}': 1700000000123,
        '{"timestamp":"1700000000123"}': 1700000000123,
        '{"timestamp":"2023-11-14T22:13:20.123Z"}': 1700000000123,
        '{"timestamp":"2023-11-15T03:43:20.123999999+05:30"}': 1700000000123,
        '{"timestamp":"2023-11-14T15:13:20-0700"}': 1700000000000,
        '{"timestamp":"1969-12-31T23:59:59.9995Z"}': -1,
        '{"timestamp":-5}': -5,
        "{}": None,
    }
    assert (
        collect_column_by_message(spark, envelopes.decode, cases, "event_ms") == cases
    )


def test_routing_key_extraction_ignores_unrelated_fields(spark):
    cases = {
        '{"after":{"userId":"new"},"before":{"userId":"old"},"timestamp":[]}': "new",
        '{"after":null,"before":{"userId":"old"}}': "old",
        '{"before":{"userId":""},"op":7}': "",
        '{"after":{"userId":-42}}': "-42",
        '{"after":{"userId":"a"},"meta":{"k":1,"k":2}}': "a",
        f'{{"after":{{"userId":{"1234567890" * 5}}}}}': "1234567890" * 5,
        '{"after":{"userId":"\\ud83d\\ude00\\n"}}': "😀\n",
        '{"after":{},"before":{"userId":"old"}}': None,
        '{"after":"text","before":{"userId":"old"}}': None,
        '{"after":{"userId":4.5}}': None,
        '{"after":{"userId":["a"]}}': None,
        '{"after":{"userId":"cut"}': None,
    }
    assert (
        collect_column_by_message(
            spark,
            lambda df: envelopes.with_routing_key(df, "msg_value", "key"),
            cases,
            "key",
        )
        == cases
    )


def test_encode_decode_round_trip(spark):
    null_image = dict.fromkeys(["user_id", "name", "created_ms", "modified_ms"])
    rows = [
        make_change(1, "c", 'q"\\😀\n', ""),
        make_change(2, "d", "a", None),
        make_change(3, None, "a", before=null_image),
    ]
    changes_df = frame(spark, USER_CHANGES_SCHEMA, rows).select(
        "seq", "op", "before_image", "after_image", "event_ms"
    )
    decoded_df = envelopes.decode(
        changes_df.select("seq", envelopes.encode().alias("msg_value"))
    )
    assert values(
        decoded_df.where("well_formed AND NOT has_unknown_fields"), *changes_df.columns
    ) == values(changes_df)


def test_key_partitioning_matches_jvm_producer(spark):
    expected = [
        ("", 0, 0, 0),
        ("123", 48690, 0, 2),
        ("Zoë", 90166, 1, 2),
        ("a😀b", 57849694, 1, 2),
        ("polygenelubricants", -(2**31), 2, 0),
        ("u1", 3676, 1, 0),
        ("user-000000000042", -665346240, 0, 0),
    ]
    keys_df = frame(spark, "key string", [row[:1] for row in expected])
    assert (
        values(
            keys_df.select(
                "key", key_hash("key"), partition_for("key", 3), partition_for("key", 4)
            )
        )
        == expected
    )

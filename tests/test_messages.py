import json
import random
from datetime import datetime, timedelta

import pytest

from tarnflow.functions.times import as_utc
from tarnflow.operators.cells import parse_samples
from tarnflow.operators.decoding import POSITION, bad_messages, decode_records
from tarnflow.operators.encoding import to_messages, encode_batches
from tarnflow.plans.publish import PublishReport, publish_live, publish_sheet
from tarnflow.queries.messages import publish_live_feed, publish_sample_batches
from tarnflow.queries.shared_sql import TYPED_SHEET_SQL
from tarnflow.schemas import MESSAGE_SCHEMA, SAMPLE_SCHEMA
from tarnflow.sources.tables import create_small_df
from tarnflow.sources.topics import FileTopic, KafkaTopic, from_kafka_rows, open_topic
from tests.building import at, messages, get_physical_plan, collect_sorted_rows, sheet
from tests.comparing import run_duckdb_sql

# Synthetic, deliberately invalid payloads mapped to their expected rejection reasons.
BAD_PAYLOADS = {
    None: "empty",
    b"": "empty",
    b"  ": "not_json",
    b"ping": "not_json",
    b'[{"SITE_ID": "\xff"}]': "not_json",
    b'[{"SITE_ID": "a"}, {"SITE_ID": "b': "not_json",
    b'[{"SITE_ID": "a"}': "not_json",
    b"[{'SITE_ID': 'a'}]": "not_json",
    b"[{}] trailing": "not_json",
    b"[{}][{}]": "not_json",
    b"[{}],[{}]": "not_json",
    b"{},{}": "not_json",
    b"{}]": "not_json",
    b"[{}]]": "not_json",
    b"[{},]": "not_json",
    b"42 43": "not_json",
    b"Infinity": "not_json",
    b'[{"PH_LAB": +INF, "SITE_ID": -INF}]': "not_json",
    b'{"SITE_ID": "a\\\\", "PH_LAB": -Infinity}': "not_json",
    b"42": "no_records",
    b"NaN": "no_records",
    b"null": "no_records",
    b'"text"': "no_records",
    b'""': "no_records",
    b"[]": "no_records",
    b"[{}, null]": "no_records",
    b"[{}, 2]": "no_records",
    b'[{"PH_LAB": "n.d."}, "x"]': "no_records",
    b"[[{}]]": "no_records",
}


def test_bad_message_yields_no_records_and_one_rejection_reason(spark):
    messages_df = messages(
        spark, *BAD_PAYLOADS, "{}", ' \n{"PH_LAB": NaN}\n', "[{}, {}]"
    )
    expected = [
        (offset, len(value or b""), reason)
        for offset, (value, reason) in enumerate(BAD_PAYLOADS.items())
    ]
    assert (
        collect_sorted_rows(
            bad_messages(messages_df), "msg_offset", "byte_count", "reason"
        )
        == expected
    )
    valid_offset = len(BAD_PAYLOADS)
    positions = collect_sorted_rows(
        decode_records(messages_df, *POSITION), "msg_offset", "record_no"
    )
    assert positions == [
        (valid_offset, 1),
        (valid_offset + 1, 1),
        (valid_offset + 2, 1),
        (valid_offset + 2, 2),
    ]


FIELD_CASES = {
    "SITE_ID": {
        '" é\\n"': " é\n",
        '""': "",
        '"5"': "5",
        '"NaN"': "NaN",
        '"\\" Infinity"': '" Infinity',
        '"true"': "true",
        '"{}"': "{}",
        **dict.fromkeys(["5", "-0.5e3", "true", "NaN", "null", '["a"]', '{"a": 1}']),
    },
    "PH_LAB": {
        "7": 7.0,
        "-6.5e-1": -0.65,
        "0.30000000000000004": 0.1 + 0.2,
        **dict.fromkeys(
            ['"6.5"', '"NaN"', '""', "NaN", '"INF"', "1e999", "true", "[6.5]"]
        ),
    },
    "batch_id": {
        "3000000001": 3000000001,
        **dict.fromkeys(["1.0", "1e2", '"1"', "NaN", "9223372036854775808"]),
    },
    "DATE_SMP": {
        '"2025-03-09 02:30:00"': datetime(2025, 3, 9, 2, 30),
        '"2004-05-17T08:15:02.104233"': datetime(2004, 5, 17, 8, 15, 2, 104233),
        '"2004-05-17T08:15:02.5"': datetime(2004, 5, 17, 8, 15, 2, 500000),
        **dict.fromkeys(
            ['"NaT"', '"2004-05-17"', '"2011-02-30 00:00:00"', "1084752000"]
        ),
        '"2004-05-17T08:15:02Z"': None,
    },
}


@pytest.mark.parametrize("field", FIELD_CASES)
def test_type_mismatch_nulls_only_the_affected_field(spark, field):
    cases = FIELD_CASES[field]
    suffix = '"unknown": [1], "program_id": "wrong case", "PROGRAM_ID": "p"}, {"PROGRAM_ID": "q"}]'
    messages_df = messages(
        spark, *(f'[{{"{field}": {text}, {suffix}' for text in cases)
    )
    decoded_df = decode_records(messages_df.repartition(2), *POSITION)
    actual = collect_sorted_rows(
        decoded_df, "record_no", "msg_offset", field, "program_id"
    )
    assert actual == [
        *((1, offset, value, "p") for offset, value in enumerate(cases.values())),
        *((2, offset, None, "q") for offset in range(len(cases))),
    ]


def test_decoding_uses_no_python_udf_or_shuffle(spark):
    plan = get_physical_plan(decode_records(messages(spark, "{}")))
    assert "Exchange" not in plan and "Python" not in plan


def test_encode_decode_round_trip(spark):
    rng = random.Random(1)
    row_numbers = sorted(rng.sample(range(-50, 50), 20) + [2**62, 2**62 + 1, 2**62 + 2])
    rows = [
        {
            "row_no": row_no,
            "site_id": "".join(rng.choices('0a ,"\\\n\r\tµ😀{', k=rng.randrange(6))),
            "date_smp": rng.choice(["2025-03-09 02:30:00", "1/2/1904", "unknown"]),
            "ph_lab": rng.choice([repr(rng.random()), "1e-300", "NaN"]),
        }
        for row_no in row_numbers
    ]
    samples_df = parse_samples(sheet(spark, *rng.sample(rows, len(rows))))
    decoded_df = decode_records(
        to_messages(encode_batches(samples_df, at(0), 4)), *POSITION
    )
    actual = collect_sorted_rows(
        decoded_df, "batch_id", "record_no", "ingestion_timestamp", *SAMPLE_SCHEMA.names
    )
    assert actual == [
        (
            index // 4 + 1,
            index % 4 + 1,
            at(0) + timedelta(seconds=index // 4 * 10),
            *row[1:],
        )
        for index, row in enumerate(
            collect_sorted_rows(samples_df, "row_no", *SAMPLE_SCHEMA.names)
        )
    ]


def test_sheet_is_published_as_standard_json_in_row_order(spark, small_data):
    expected = run_duckdb_sql(
        small_data, f"{TYPED_SHEET_SQL} ORDER BY row_no"
    ).to_pylist()
    batches = collect_sorted_rows(publish_sample_batches(spark, small_data))
    assert len(batches) == -(-len(expected) // 10)
    for index, (*metadata, payload) in enumerate(batches):
        rows = expected[10 * index : 10 * index + 10]
        sent_at = datetime(2025, 4, 1) + timedelta(seconds=10 * index)
        assert metadata == [
            index + 1,
            rows[0]["row_no"],
            rows[-1]["row_no"],
            len(rows),
            sent_at,
        ]
        assert json.loads(payload, parse_constant=pytest.fail) == [
            {name.upper(): value for name, value in row.items() if name != "row_no"}
            | {"DATE_SMP": row["date_smp"] and str(row["date_smp"])}
            | {"batch_id": index + 1, "ingestion_timestamp": sent_at.isoformat()}
            for row in rows
        ]


@pytest.mark.parametrize("row_count, batch_count", [(0, 0), (21, 3)])
def test_publish_reports_record_and_batch_counts(
    spark, tmp_path, row_count, batch_count
):
    report = publish_sheet(
        sheet(spark, *[{}] * row_count), FileTopic(str(tmp_path)), at(0)
    )
    assert report == PublishReport(row_count, batch_count)


def test_kafka_url_defaults_to_latest_offsets():
    topic = open_topic("kafka://a:9092,b:9092/samples")
    assert topic == KafkaTopic("a:9092,b:9092", "samples")
    assert topic.reader_options(64) == {
        "kafka.bootstrap.servers": "a:9092,b:9092",
        "subscribe": "samples",
        "startingOffsets": "latest",
        "minPartitions": "64",
    }
    backfill = open_topic("kafka://a:9092/samples?startingOffsets=earliest")
    assert backfill.reader_options(64)["startingOffsets"] == "earliest"
    assert "earliest" not in repr(backfill)
    assert open_topic("hdfs:///topics/samples") == FileTopic("hdfs:///topics/samples")
    with pytest.raises(ValueError):
        open_topic("kafka://a:9092")


def test_kafka_rows_convert_to_message_schema(spark):
    kafka_schema = "value binary, partition int, offset bigint, timestamp timestamp"
    messages_df = from_kafka_rows(
        create_small_df(spark, [(b"{}", 3, 7, at(0))], kafka_schema)
    )
    assert messages_df.schema == MESSAGE_SCHEMA
    assert collect_sorted_rows(messages_df) == [(3, 7, at(0), b"{}")]


def test_live_feed_uses_wall_clock_timestamps_and_pauses_between_batches(
    spark, tmp_path
):
    topic = FileTopic(str(tmp_path))
    pause = timedelta(seconds=0.7)
    sheet_df = sheet(spark, *({"site_id": site} for site in "abcde"))
    report = publish_live(sheet_df, topic, batch_size=2, pause=pause)
    assert (report.record_count, report.batch_count) == (5, 3)
    decoded_df = decode_records(spark.read.parquet(topic.path), "sent_at")
    assert collect_sorted_rows(decoded_df, "sent_at") == collect_sorted_rows(
        decoded_df, "ingestion_timestamp"
    )
    first, second, third = (
        sent_at
        for _, sent_at in collect_sorted_rows(decoded_df, "site_id", "sent_at")[::2]
    )
    assert report.started <= as_utc(first) and as_utc(third) <= report.ended
    assert min(second - first, third - second) >= pause

    publish_live(sheet_df, topic, batch_size=5, pause=timedelta(0))
    assert collect_sorted_rows(spark.read.parquet(topic.path), "msg_offset") == [
        (n,) for n in range(4)
    ]


def test_live_and_scheduled_feeds_publish_same_records(spark, small_data):
    def mask_ingestion_timestamps(batches_df):
        payloads = collect_sorted_rows(batches_df, "batch_id", "payload")
        return [
            [{**r, "ingestion_timestamp": 0} for r in json.loads(p)]
            for _, p in payloads
        ]

    live_df = publish_live_feed(spark, small_data)
    assert live_df.filter("NOT sent_at BETWEEN run_started AND run_ended").isEmpty()
    assert mask_ingestion_timestamps(live_df) == mask_ingestion_timestamps(
        publish_sample_batches(spark, small_data)
    )

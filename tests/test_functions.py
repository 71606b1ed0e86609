import csv
import io
import random
from datetime import date, datetime
from urllib.parse import unquote_plus

import pytest
from pyspark.sql import functions as F

from lakedock.functions import names, times
from lakedock.functions.delimited import split_records, split_values
from lakedock.functions.encodings import decode_text, standard_encoding
from lakedock.functions.patterns import to_spark_regex
from lakedock.functions.values import parse_value, type_name
from tests import brute_force
from tests.helpers import evaluate


def assert_expression_results(spark, data_type, cases, expression):
    assert (
        dict(zip(cases, evaluate(spark, data_type, list(cases), expression))) == cases
    )


def split(spark, texts, delimiter):
    def parse_csv(text):
        return F.transform(
            split_records(text, delimiter),
            lambda record: split_values(record, delimiter),
        )

    return evaluate(spark, "string", texts, parse_csv)


def test_decode_key_matches_unquote_plus(spark):
    tokens = "a + / é % %2 %2B %25 %zz %-1 %C3 %a9 %E9 %ED %A0 %80 %F0".split()
    rng = random.Random(1)
    keys = ["".join(rng.choices(tokens, k=rng.randint(0, 6))) for _ in range(3000)]
    assert evaluate(spark, "string", keys, names.decode_key) == [
        unquote_plus(key) for key in keys
    ]


def test_name_parsing_falls_back_to_full_string(spark):
    assert_expression_results(
        spark,
        "string",
        {"a/b/c.csv": "c.csv", "c": "c", "a/": "", "": ""},
        names.file_name,
    )
    assert_expression_results(
        spark,
        "string",
        {"a.tar.GZ": "GZ", "README": "README", "draft.": ""},
        names.extension,
    )
    assert_expression_results(
        spark,
        "string",
        {"x:y:feeder": "feeder", "feeder": "feeder", "x:": ""},
        names.account,
    )


def test_archive_folder_names_are_sanitized(spark):
    cases = {
        "Reviews_1.csv": "reviews",
        "2025_a.csv": "dates",
        "": "dates",
        "../x": "dates",
        "é.csv": "dates",
    }
    assert_expression_results(
        spark,
        "string",
        cases,
        lambda file: names.archive_path_parts(
            file, times.timestamp_literal(datetime(2025, 3, 1))
        )["name"],
    )


@pytest.mark.parametrize("zone", ["UTC", "Europe/Berlin"])
def test_time_functions_ignore_session_time_zone(spark, configure, zone):
    configure({"spark.sql.session.timeZone": zone})
    berlin_dst_gap_ts = datetime(2025, 3, 30, 2, 30)
    cases = {
        "2025-03-30T02:30:00Z": berlin_dst_gap_ts,
        "2025-03-30T02:30Z": berlin_dst_gap_ts,
        "2025-03-30T08:00:00+05:30": berlin_dst_gap_ts,
        "2025-03-29T23:30:00,000001-0300": berlin_dst_gap_ts.replace(microsecond=1),
        "2025-03-30T02:30:00": None,
        "2025-03-30 02:30:00Z": None,
        "2025-02-30T02:30:00Z": None,
        "2025-03-30T02:30:00Z\n": None,
        "now": None,
    }
    assert_expression_results(spark, "string", cases, times.parse_event_time)
    assert_expression_results(
        spark,
        "timestamp_ntz",
        {berlin_dst_gap_ts.replace(microsecond=999999): "20250330023000"},
        times.compact_time,
    )
    delays = {
        datetime(2025, 3, 30, 4, 30): 7_200_000,
        datetime(2025, 3, 30, 2, 29, 59, 999999): -1,
    }
    assert_expression_results(
        spark,
        "timestamp_ntz",
        delays,
        lambda end: times.millis_between(
            times.timestamp_literal(berlin_dst_gap_ts), end
        ),
    )


@pytest.mark.parametrize(
    ("type_nm", "parsed", "refused"),
    [
        (
            "integer",
            {"+007": 7, "-2147483648": -(2**31)},
            ["2147483648", "12.5", "1.0", " 1", "1\n", "1e3", "١"],
        ),
        (
            "long",
            {"9223372036854775807": 2**63 - 1},
            ["9223372036854775808", "1L", "-", "NULL"],
        ),
        (
            "double",
            {"5.": 5.0, "-.5": -0.5, "1E+3": 1000.0},
            ["7,5", "NaN", "Infinity", "1e999", "1d", ".", "0x1p3"],
        ),
        (
            "date",
            {"2024-02-29": date(2024, 2, 29)},
            ["2023-02-29", "2024-2-9", "2024", "2024-02-29T", "0000-01-01"],
        ),
        (
            "timestamp",
            {"2024-02-29T01:02:03.1234567Z": datetime(2024, 2, 29, 1, 2, 3, 123456)},
            [
                "2024-02-29",
                "2024-02-29 24:00:00",
                "2024-02-29 01:02",
                "2024-02-29 01:02:03+01:00",
            ],
        ),
        ("string", {" NULL ": " NULL "}, [None]),
    ],
)
def test_values_are_parsed_strictly(spark, type_nm, parsed, refused):
    assert_expression_results(
        spark,
        "string",
        {**parsed, **dict.fromkeys(refused)},
        lambda text: parse_value(text, type_nm),
    )


def test_type_and_encoding_names_are_case_insensitive_but_not_trimmed(spark):
    assert_expression_results(
        spark,
        "string",
        {"Long": "long", " long ": "string", "int": "string", "decimal(9,2)": "string"},
        type_name,
    )
    encodings = {
        None: "UTF-8",
        "Utf8": "UTF-8",
        "latin1": "ISO-8859-1",
        "utf-16le": "UTF-16LE",
    }
    assert_expression_results(
        spark, "string", {**encodings, "UTF-8 ": None, "": None}, standard_encoding
    )


@pytest.mark.parametrize(
    ("encoding", "written_as", "marked"),
    [
        ("UTF-8", "utf-8", True),
        ("UTF-8", "utf-8", False),
        ("ISO-8859-1", "latin-1", False),
        ("US-ASCII", "ascii", False),
        ("UTF-16", "utf-16-le", True),
        ("UTF-16", "utf-16-be", True),
        ("UTF-16", "utf-16-be", False),
        ("UTF-16LE", "utf-16-le", False),
        ("UTF-16BE", "utf-16-be", True),
        ("UTF-32", "utf-32-le", True),
        ("UTF-32", "utf-32-be", False),
    ],
)
def test_decode_text_matches_stdlib_on_malformed_input(
    spark, encoding, written_as, marked
):
    # Synthetic data: text mixed with lone surrogates and invalid bytes.
    tokens = [
        text.encode(written_as, "ignore")
        for text in ("a", ",", "\n", "é", "デ", "🎬", "$1", "\\")
    ]
    tokens += [b"\xe9", b"\xd8\xd8", b"\xdc\xdc", b"\x80\x80\x80\x80"]
    rng = random.Random(2)
    texts = [
        b"",
        *(
            b"".join([*rng.choices(tokens, k=rng.randint(0, 6)), tokens[0]])
            for _ in range(1000)
        ),
    ]
    bom = "\ufeff".encode(written_as) if marked else b""
    decoded = evaluate(
        spark,
        "binary",
        [bom + text for text in texts],
        lambda content: decode_text(content, encoding),
    )
    assert decoded == [text.decode(written_as, "replace") for text in texts]


@pytest.mark.parametrize("delimiter", [",", "|", "\t", "\\", " ", "]"])
def test_csv_round_trip(spark, delimiter):
    rng = random.Random(3)
    tokens = ["a", '"', delimiter, "\n", "\r\n", "\r", "\\", " ", "$1", "é"]

    def random_field():
        return "".join(rng.choices(tokens, k=rng.randint(0, 4)))

    tables = [
        [
            [random_field() for _ in range(rng.randint(1, 4))]
            for _ in range(rng.randint(0, 4))
        ]
        for _ in range(500)
    ]
    texts = []
    for table in tables:
        quoting = rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        line_ending = rng.choice(["\n", "\r\n", "\n\r\n"])
        csv.writer(
            buffer := io.StringIO(),
            delimiter=delimiter,
            quoting=quoting,
            lineterminator=line_ending,
        ).writerows(table)
        texts.append(buffer.getvalue())
    assert split(spark, texts, delimiter) == [
        [[value or None for value in row] for row in table] for table in tables
    ]


@pytest.mark.parametrize("delimiter", [";", "||", "<>"])
def test_nonstandard_csv_parsing_matches_brute_force(spark, delimiter):
    rng = random.Random(4)
    tokens = [
        "a",
        delimiter,
        delimiter[0],
        "\n",
        "\r",
        "\r\n",
        ' 5" disk',
        f'\n"x{delimiter}\n"{delimiter}',
    ]
    texts = ["".join(rng.choices(tokens, k=rng.randint(0, 8))) for _ in range(1500)]
    assert split(spark, texts, delimiter) == [
        brute_force.csv_records(text, delimiter) for text in texts
    ]


def test_malformed_quoting_does_not_affect_other_fields(spark):
    # Synthetic data: a record in a different CSV dialect and an unterminated quote.
    assert split(spark, ['"a"|"b",c\n"d,e\nf'], ",") == [
        [['a|"b"', "c"], ['"d', "e"], ["f"]]
    ]


def test_long_fields_and_wide_records_are_not_truncated(spark):
    long_field = 'say "hi",\n' * 200_000
    wide_record = ["x"] * 100_000
    text = (
        '"'
        + long_field.replace('"', '""')
        + '",1\n'
        + ",".join(f'"{value}"' for value in wide_record)
    )
    assert split(spark, [text], ",") == [[[long_field, "1"], wide_record]]


@pytest.mark.parametrize(
    ("pattern", "matching", "others"),
    [
        (
            r"^a_[[:digit:]]{2}\.csv$",
            ["a_12.csv"],
            ["a_::.csv", "a_12.csv\n", "A_12.csv"],
        ),
        (r"(?i)^é[[:alnum:]_]+$", ["É_a1"], ["é-"]),
        (r"^[^[:upper:]]$", ["a"], ["A"]),
        (r"a.b", ["xa\nbx"], ["ab"]),
        (r"\mcast\M", ["a cast."], ["broadcast", "casts"]),
        (r"\ya\b", ["a\b"], ["a "]),
        (r"^[]a[&&$]+\Z", ["]a[&$"], ["b"]),
        (r"a{b}(?#note)c+?", ["a{b}c"], ["abc"]),
        (r"^(a|b)\1\++$", ["aa++"], ["ab+"]),
        (r"***=a.(b", ["xa.(b"], ["ax(b"]),
        ("", ["", "anything"], []),
    ],
)
def test_regex_translation_preserves_postgresql_semantics(
    spark, pattern, matching, others
):
    cases = {**dict.fromkeys(matching, True), **dict.fromkeys(others, False)}
    assert_expression_results(
        spark, "string", cases, lambda name: name.rlike(to_spark_regex(spark, pattern))
    )


@pytest.mark.parametrize(
    "pattern",
    [
        None,
        "(",
        "[a",
        "*a",
        "a\\",
        "[[:digits:]]",
        r"\p{L}",
        "a*+",
        "a(?i)b",
        "(?<n>a)",
    ],
)
def test_invalid_patterns_are_rejected(spark, pattern):
    assert to_spark_regex(spark, pattern) is None

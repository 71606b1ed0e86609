"""Brute-force reference implementations that process one character, row and file at a time.

This module does not use the library, so it can serve as an independent test oracle.
"""

import io
import json
import math
import re
import zipfile
import zlib
from collections import Counter, defaultdict
from datetime import UTC, date, datetime
from functools import cache
from urllib.parse import unquote_plus
from xml.dom import minidom

import pyarrow.parquet as pq

ENCODINGS = {
    "UTF-8",
    "UTF8",
    "ISO-8859-1",
    "LATIN1",
    "US-ASCII",
    "UTF-16",
    "UTF-16BE",
    "UTF-16LE",
    "UTF-32",
}
EXISTING_TABLES = ["reviews", "movies", "cast_credits", "crew_credits"]
FINAL_STATES = {
    "unsupported": "Running",
    "unreadable": "Failed",
    "bad_catalog": "Ready",
    "conflict": "Ready",
}


def csv_records(text, delimiter):
    records = []
    fields = []
    field = ""
    field_started = False
    in_quotes = False
    pos = 0
    while pos < len(text):
        step = 1
        if in_quotes:
            if text.startswith('""', pos):
                field, step = field + '"', 2
            elif text[pos] == '"':
                in_quotes = False
            else:
                field += text[pos]
        elif text.startswith(delimiter, pos):
            fields = [*fields, field or None]
            field = ""
            field_started = False
            step = len(delimiter)
        elif text.startswith(("\n", "\r\n"), pos):
            if fields or field_started:
                records.append([*fields, field or None])
            fields, field, field_started = [], "", False
        elif text[pos] == '"' and not field_started:
            in_quotes = field_started = True
        else:
            field, field_started = field + text[pos], True
        pos += step
    return [*records, [*fields, field or None]] if fields or field_started else records


def zip_members(content):
    """Return (name, bytes) for each file in a ZIP archive, or None if the archive is corrupt."""
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            return [
                (info.filename, archive.read(info))
                for info in archive.infolist()
                if not info.is_dir()
            ]
    except (zipfile.BadZipFile, zlib.error, EOFError):
        return None


def sheet_rows(content):
    """Return the non-empty rows of the first worksheet, or None if the workbook is corrupt."""
    parts = dict(zip_members(content) or [])
    if "xl/workbook.xml" not in parts:
        return None

    def find_elements(part, tag):
        return (
            minidom.parseString(parts[part]).getElementsByTagName(tag)
            if part in parts
            else []
        )

    def get_text(node, tag):
        return "".join(
            child.data
            for element in node.getElementsByTagName(tag)
            for child in element.childNodes
        )

    relationship_id = find_elements("xl/workbook.xml", "sheet")[0].getAttribute("r:id")
    targets = {
        r.getAttribute("Id"): r.getAttribute("Target")
        for r in find_elements("xl/_rels/workbook.xml.rels", "*")
    }
    shared_strings = [
        get_text(item, "t") for item in find_elements("xl/sharedStrings.xml", "si")
    ]
    rows = []
    for row in find_elements(f"xl/{targets[relationship_id]}", "row"):
        cells = {}
        for cell in row.getElementsByTagName("c"):
            value = get_text(cell, "t") or get_text(cell, "v")
            if value := (
                shared_strings[int(value)] if cell.getAttribute("t") == "s" else value
            ):
                cells[ord(cell.getAttribute("r")[0]) - ord("A")] = value
        if cells:
            rows.append([cells.get(index) for index in range(max(cells) + 1)])
    return rows


def parse_value(text, data_type):
    type_name = data_type.lower()
    if text is None or type_name not in (
        "long",
        "integer",
        "double",
        "date",
        "timestamp",
    ):
        return text
    try:
        if type_name in ("long", "integer") and re.fullmatch(r"[+-]?[0-9]+", text):
            limit = 2**63 if type_name == "long" else 2**31
            return int(text) if -limit <= int(text) < limit else None
        if type_name == "double" and re.fullmatch(r"[0-9eE.+-]+", text):
            return float(text) if math.isfinite(float(text)) else None
        if type_name == "date" and re.fullmatch(r"\d{4}-\d\d-\d\d", text):
            return date.fromisoformat(text)
        if type_name == "timestamp" and re.fullmatch(
            r"\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(\.\d+)?Z?", text
        ):
            return datetime.fromisoformat(text.rstrip("Z"))
    except ValueError:
        pass
    return None


class Target:
    """In-memory target table that upserts one batch at a time; SCD Type 2 if it has tracked columns."""

    def __init__(self, rows, keys, tracked=None):
        self.keys, self.tracked = keys, tracked
        self.rows, self.live = [], defaultdict(list)
        for row in rows:
            self._add(dict(row))

    def load(self, source_rows, effective_time=None):
        """Upsert the source rows. Return False and change nothing if several match the same target row."""
        key_counts = Counter(self._key(row) for row in source_rows)
        if any(count > 1 and self.live[key] for key, count in key_counts.items()):
            return False
        for row in source_rows:
            for existing in self.live[self._key(row)]:
                if not self.tracked:
                    existing.update(row)
                elif any(
                    repr(existing[name]) != repr(row[name]) for name in self.tracked
                ):
                    existing.update(end_date=effective_time, is_current=False)
            self.live[self._key(row)] = [
                r for r in self.live[self._key(row)] if r.get("is_current", True)
            ]
        for row in [row for row in source_rows if not self.live[self._key(row)]]:
            self._add(
                {**row, **audit_columns(effective_time)} if self.tracked else dict(row)
            )
        return True

    def _key(self, row):
        return tuple(row[name] for name in self.keys)

    def _add(self, row):
        self.rows.append(row)
        if None not in self._key(row) and row.get("is_current", True):
            self.live[self._key(row)].append(row)


def audit_columns(effective_time):
    return {"effective_date": effective_time, "end_date": None, "is_current": True}


def load_lines(rows, staged_lines, keys, tracked=None):
    """Upsert each distinct staged line individually, in arrival order, and return the table's rows."""
    target = Target(rows, keys, tracked)
    order_cols = ("arrived_at", "file_id", "line_no")
    distinct_lines = {
        tuple(line[name] for name in order_cols): line for line in staged_lines
    }
    for (arrived_at, _, _), line in sorted(distinct_lines.items()):
        target.load(
            [{name: value for name, value in line.items() if name not in order_cols}],
            arrived_at,
        )
    return target.rows


@cache
def read(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


class Store:
    """In-memory catalogs and landed objects for one input directory."""

    def __init__(self, data_dir, edition=""):
        self.data_dir = data_dir
        self.entities = sorted(
            read(data_dir, f"entity_catalog{edition}"),
            key=lambda entity: entity["table_id"],
        )
        self.objects = {
            (row["bucket"], row["key_path"]): row
            for row in read(data_dir, "landed_objects")
        }
        self.columns = defaultdict(list)
        for attribute in sorted(
            read(data_dir, f"attribute_catalog{edition}"),
            key=lambda row: row["ordinal_pos"],
        ):
            self.columns[attribute["table_id"]].append(attribute)

    def route(self, key_path):
        for entity in self.entities:
            pattern = entity["file_pattern"]
            for posix_class, char_range in (
                ("digit", "0-9"),
                ("alpha", "a-zA-Z"),
                ("alnum", "a-zA-Z0-9"),
            ):
                pattern = pattern and pattern.replace(f"[:{posix_class}:]", char_range)
            if pattern and re.search(pattern, key_path.rpartition("/")[2]):
                return entity
        return None

    def csvs(self, entity, content):
        """Return the records of each CSV in a file, or None if the file is corrupt."""
        if entity["preproc"] == "exceltocsv":
            rows = sheet_rows(content)
            return None if rows is None else [rows]
        members = (
            zip_members(content)
            if entity["preproc"] == "unzip"
            else [(".csv", content)]
        )
        if members is None:
            return None
        encoding = (
            (entity["file_encd"] or "UTF-8") if self.knows_encoding(entity) else "UTF-8"
        )
        texts = (
            data.decode(encoding, "replace")
            for name, data in members
            if name.lower().endswith(".csv")
        )
        return [
            csv_records(text.removeprefix("\ufeff"), entity["delim_cd"] or ",")
            for text in texts
        ]

    def readable(self):
        """Yield (object row, entity, parsed CSVs) for each readable file."""
        for row in self.objects.values():
            entity = self.route(row["key_path"])
            if (
                entity
                and entity["preproc"] in ("na", "unzip", "exceltocsv")
                and self.knows_encoding(entity)
            ):
                if (csvs := self.csvs(entity, row["content"])) is not None:
                    yield row, entity, csvs

    def typed(self, entity, fields):
        columns = self.columns[entity["table_id"]]
        padded = [*fields, *[None] * len(columns)]
        return {
            column["col_nm"]: parse_value(field, column["data_type"])
            for column, field in zip(columns, padded)
        }

    def marked(self, entity, flag):
        return [
            column["col_nm"]
            for column in self.columns[entity["table_id"]]
            if column[flag]
        ]

    def is_sound(self, entity):
        col_names = [
            column["col_nm"].lower() for column in self.columns[entity["table_id"]]
        ]
        mergeable = (
            entity["scd_type"] == "1"
            or entity["scd_type"] == "2"
            and self.marked(entity, "scd_col_ind")
        )
        key_cols = self.marked(entity, "primary_key_ind")
        return (
            mergeable
            and key_cols
            and self.knows_encoding(entity)
            and len(set(col_names)) == len(col_names)
        )

    @staticmethod
    def knows_encoding(entity):
        return (entity["file_encd"] or "UTF-8").upper() in ENCODINGS

    def ingest(self, files, initial_tables=None):
        """Load files in the given order. Return each file's outcome and the resulting rows by table name."""
        targets, outcomes = {}, []
        for entity in self.entities:
            if table_name(entity) in (initial_tables or {}):
                targets[table_name(entity)] = self._target(
                    entity, initial_tables[table_name(entity)]
                )
            elif (
                entity["database_nm"] == "film"
                and entity["table_nm"] in EXISTING_TABLES
            ):
                targets[table_name(entity)] = self._target(
                    entity, read(self.data_dir, entity["table_nm"])
                )
        for file in files:
            entity = self.route(file["key_path"])
            outcome, rows_read = self._ingest_one(file, entity, targets)
            outcomes.append(
                {
                    "id": file.get("id"),
                    "table_id": entity and entity["table_id"],
                    "outcome": outcome,
                    "final_state": FINAL_STATES.get(outcome),
                    "rows_read": rows_read,
                }
            )
        return outcomes, {name: target.rows for name, target in targets.items()}

    def _ingest_one(self, file, entity, targets):
        if entity is None:
            return "discarded", None
        if entity["preproc"] not in ("na", "unzip", "exceltocsv"):
            return "unsupported", None
        landed_object = self.objects.get((file["bucket"], file["key_path"]))
        csvs = landed_object and self.csvs(entity, landed_object["content"])
        if csvs is None:
            return "unreadable", None
        if not self.is_sound(entity):
            return "bad_catalog", None
        rows = [self.typed(entity, fields) for fields in data_records(entity, csvs)]
        if table_name(entity) not in targets:
            audit_values = (
                audit_columns(file["created"]) if entity["scd_type"] == "2" else {}
            )
            targets[table_name(entity)] = self._target(
                entity, [{**row, **audit_values} for row in rows]
            )
        return (
            "loaded"
            if targets[table_name(entity)].load(rows, file["created"])
            else "conflict"
        ), len(rows)

    def _target(self, entity, rows):
        tracked_cols = (
            self.marked(entity, "scd_col_ind") if entity["scd_type"] == "2" else None
        )
        return Target(rows, self.marked(entity, "primary_key_ind"), tracked_cols)


def table_name(entity):
    return f"{entity['database_nm']}.{entity['table_nm']}"


def data_records(entity, csvs):
    return [
        fields
        for records in csvs
        for fields in records[1 if entity["header_row"] else 0 :]
    ]


def files_in_load_order(data_dir, *states):
    files = (row for row in read(data_dir, "file_reg") if row["state"] in states)
    return sorted(files, key=lambda row: (row["created"], row["id"]))


def announced_files(data_dir):
    """Return a registry row, without ID or job, for each record of each valid message, including redeliveries."""
    files = []
    for message in read(data_dir, "queue_messages"):
        try:
            records = json.loads(message["body"])["Records"]
            files += [_to_registry_row(record) for record in records]
        except (ValueError, KeyError, TypeError, AttributeError):
            continue
    return files


def _to_registry_row(record):
    key_path = unquote_plus(record["s3"]["object"]["key"])
    size = record["s3"]["object"]["size"]
    event_time = datetime.fromisoformat(record["eventTime"])
    file_name = key_path.rpartition("/")[2]
    if type(size) is not int or event_time.tzinfo is None:
        raise ValueError(record)
    return {
        "owner_acc": record["userIdentity"]["principalId"].rpartition(":")[2],
        "bucket": record["s3"]["bucket"]["name"],
        "region": record["awsRegion"],
        "key_path": key_path,
        "file": file_name,
        "file_size": size,
        "file_ext": file_name.rpartition(".")[2],
        "created": event_time.astimezone(UTC).replace(tzinfo=None),
        "state": "Registered",
        "last_updated": None,
    }

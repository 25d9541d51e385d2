"""Naive in-memory reference implementations that compute the expected results of the schemaless JSON jobs."""

from __future__ import annotations

import json
import re
from collections import Counter, defaultdict
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from decimal import Decimal
from functools import cached_property
from itertools import pairwise

import pyarrow.parquet as pq

NOT_JSON = object()
DEDUP_FIRST_KEYS = ("{}_id", "order_id", "deal_id", "id", "code")
DEDUP_LAST_KEYS = ("{}_id", "id")
LINK_KEYS = ("{}_id", "id", "code")
JSON_KINDS = {
    dict: "object",
    list: "array",
    str: "string",
    bool: "boolean",
    int: "number",
    Decimal: "number",
}


def parse_json(text):
    try:
        return json.loads(text, parse_float=Decimal)
    except (TypeError, ValueError):
        return NOT_JSON


def kind(value):
    return JSON_KINDS.get(type(value))


def is_integer(value):
    return type(value) is int and -(2**63) <= value < 2**63


def of_type_or_none(expected_type, value):
    """Return the value if it has the expected type, otherwise None."""
    if expected_type == "integer":
        return value if is_integer(value) else None
    if kind(value) != expected_type:
        return None
    return float(value) if expected_type == "number" else value


def frozen(value):
    """Return a hashable canonical form. Two forms, and their reprs, match if and only if the JSON values are equal."""
    if isinstance(value, dict):
        return "object", tuple((name, frozen(value[name])) for name in sorted(value))
    if isinstance(value, list):
        return "array", tuple(map(frozen, value))
    if kind(value) == "number":
        return "number", value.as_integer_ratio()
    return value if value is None else (kind(value), value)


def flatten_cells(value, prefix=""):
    cells = {}
    for name, child in value.items():
        cells |= (
            flatten_cells(child, f"{prefix}{name}.")
            if isinstance(child, dict)
            else {prefix + name: child}
        )
    return cells


def get_object_elements(value):
    return (
        [element for element in value if isinstance(element, dict)]
        if isinstance(value, list)
        else []
    )


def parse_timestamp(value):
    patterns = (
        r"(?P<day>\d\d?)\.(?P<month>\d\d?)\.(?P<year>\d{4})( (?P<hour>\d\d?):(?P<minute>\d\d)(:(?P<second>\d\d))?)?",
        r"(?P<year>\d{4})-(?P<month>\d\d)-(?P<day>\d\d)([ T](?P<hour>\d\d):(?P<minute>\d\d):(?P<second>\d\d))?",
    )
    for pattern in patterns:
        if isinstance(value, str) and (match := re.fullmatch(pattern, value, re.ASCII)):
            try:
                return datetime(
                    **{
                        part: int(digits)
                        for part, digits in match.groupdict("0").items()
                    }
                )
            except ValueError:
                return None
    return None


def stored(name):
    return re.sub(r"[ .-]", "_", name.lower())


def detect_key(candidates, table, columns):
    return next(
        (
            name
            for name in (candidate.format(table) for candidate in candidates)
            if name in columns
        ),
        None,
    )


def group_by(items, key):
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups


@dataclass(eq=False)
class Record:
    """A JSON object with a reference to its raw source row or parent row."""

    value: dict
    source: dict | None = None
    position: int = 0
    link: object = None

    @cached_property
    def cells(self):
        return flatten_cells(self.value)

    @property
    def active(self):
        return of_type_or_none("string", self.value.get("state")) in ("A", "a")

    @property
    def seq(self):
        return self.source["seq"]

    def member(self, name, expected_type):
        return of_type_or_none(expected_type, self.value.get(name))


def collect_column_values(records):
    """Map each column name to its non-null values."""
    columns = defaultdict(list)
    for record in records:
        for name, value in record.cells.items():
            columns[name] += [] if value is None else [value]
    return columns


def dense_columns(records):
    return {
        name
        for name, values in collect_column_values(records).items()
        if len(values) * 100 > len(records)
    }


def date_columns(records):
    columns = collect_column_values(records).items()
    return {
        name
        for name, values in columns
        if "date" in name.lower() and all(type(v) is str for v in values)
    }


def group_by_dedup_key(entity, records):
    """Return the deduplication key and the records grouped by it, or by full content if there is no key."""
    key = detect_key(DEDUP_FIRST_KEYS, entity, records[0].value) if records else None
    return key, list(
        group_by(
            records, lambda r: frozen(r.value.get(key) if key else r.value)
        ).values()
    )


def group_by_column(records, name):
    return group_by(records, lambda record: frozen(record.cells.get(name)))


def active_if_any(records):
    return [record for record in records if record.active] or records


def clean(entity, records):
    """Return the rows that pass the state filter, the retained columns, and the deduplicated rows to store."""
    active = active_if_any(records)
    columns = dense_columns(active)
    key = detect_key(DEDUP_LAST_KEYS, entity, columns)
    latest = (
        {group[-1] for group in group_by_column(active, key).values()}
        if key
        else set(active)
    )
    return active, columns, [record for record in active if record in latest]


@dataclass
class Table:
    name: str
    rows: list[Record]
    columns: set[str]
    depth: int = 0
    parent: Table | None = None

    @property
    def key(self):
        return detect_key(LINK_KEYS, self.name, self.columns)

    @cached_property
    def arrays(self):
        return {
            name
            for row in self.rows
            for name, value in row.cells.items()
            if type(value) is list
        } & self.columns

    def family(self):
        yield self
        key = self.key
        for array in sorted(self.arrays):
            parent_ids = [
                row.cells.get(key) if key else row_no
                for row_no, row in enumerate(self.rows)
            ]
            pairs = zip(self.rows, parent_ids, strict=True)
            rows = [
                Record(child, link=parent_id)
                for row, parent_id in pairs
                for child in get_object_elements(row.cells.get(array))
            ]
            if rows:
                yield from Table(
                    f"{self.name}_{array}",
                    rows,
                    set(collect_column_values(rows)),
                    self.depth + 1,
                    self,
                ).family()


class Response:
    def __init__(self, row):
        self.row, self.found_under, array = row, None, []
        document = parse_json(row["body"])
        if row["error"] is not None or row["status"] is None:
            self.failure = "transport_error"
        elif row["status"] >= 400:
            self.failure = "http_error"
        else:
            self.failure = "bad_json" if document is NOT_JSON else None
        if not self.failure and isinstance(document, dict):
            envelope_keys = (
                row["entity"],
                "data",
                "rows",
                "result",
                "items",
                "list",
                *document,
            )
            self.found_under = next(
                (name for name in envelope_keys if type(document.get(name)) is list),
                None,
            )
            array = document.get(self.found_under, [])
        elif not self.failure and isinstance(document, list):
            array = document
        self.records = [
            Record(value, row, position)
            for position, value in enumerate(array)
            if isinstance(value, dict)
        ]

    def __getitem__(self, name):
        return self.row[name]

    def fields(self, names):
        return tuple(self.row[name] for name in names.split())


def collect_records(responses):
    return [record for response in responses for record in response.records]


def count_failed(responses):
    return sum(bool(response.failure) for response in responses)


def expected_sync_tables(entity, dated, responses):
    """Return the expected tables keyed by normalized name, or the entity's failure reason."""
    if not dated and count_failed(responses):
        return "responses"
    records = collect_records(responses)
    records = (
        [group[0] for group in group_by_dedup_key(entity, records)[1]]
        if dated
        else records
    )
    _, columns, rows = clean(entity, records)
    tables = {}
    for table in Table(entity, rows, columns).family() if columns else ():
        output_columns = (table.columns - table.arrays) | (
            {f"{table.parent.name}_row_id"} if table.parent else set()
        )
        name = stored(table.name)
        name += "s" if not table.parent and name in ("order", "group", "user") else ""
        if name in tables or len(set(map(stored, output_columns))) < len(
            output_columns
        ):
            return "names"
        tables[name] = table
    return tables


def expected_sync_counts(entity, dated, responses):
    """Return the expected row count per output table, or the entity's failure reason."""
    tables = expected_sync_tables(entity, dated, responses)
    return (
        tables
        if isinstance(tables, str)
        else {name: len(table.rows) for name, table in tables.items()}
    )


def collect_scalar_values(entity, records):
    """Return the row count and per-column scalar values for each table derived from the uncleaned records."""
    by_table = defaultdict(lambda: (0, {}))
    for table in Table(entity, records, set(collect_column_values(records))).family():
        scalars = {
            name: [v for v in values if kind(v) != "array"]
            for name, values in collect_column_values(table.rows).items()
        }
        by_table[table.name] = len(table.rows), {
            name: values for name, values in scalars.items() if values
        }
    return by_table


class Expected:
    """Expected rows for a data directory, with one method per job. JSON output is canonicalized with ``frozen``."""

    def __init__(self, data_dir):
        self.data_dir = data_dir

    def _rows(self, name, order):
        return (
            pq.read_table(f"{self.data_dir}/{name}.parquet").sort_by(order).to_pylist()
        )

    @cached_property
    def entities(self):
        return {
            row["entity"]: row["dated"]
            for row in self._rows("feed_entities", "entity_no")
        }

    @cached_property
    def responses(self):
        return list(map(Response, self._rows("feed_responses", "response_id")))

    @cached_property
    def log(self):
        return self._rows("feed_records", "seq")

    @cached_property
    def logged(self):
        """Parsed log records, grouped by entity."""
        parsed = (Record(parse_json(row["payload"]), row) for row in self.log)
        return group_by(
            (record for record in parsed if isinstance(record.value, dict)),
            lambda r: r.source["entity"],
        )

    def run(self, entity, run_mode="full"):
        return [
            r
            for r in self.responses
            if r["entity"] == entity and r["run_mode"] == run_mode
        ]

    def _dated(self):
        return [entity for entity, dated in self.entities.items() if dated]

    def _logged_columns(self):
        for entity, records in self.logged.items():
            for name, values in collect_column_values(records).items():
                yield entity, records, name, values

    def tolerant_scan(self):
        for r in self.responses:
            outcome = r.failure or ("ok" if r.records else "empty")
            yield *r.fields("response_id entity date_begin"), outcome, len(r.records)

    def unwrap_envelope(self):
        for r in self.responses:
            for record in r.records:
                value = record.value
                yield r["response_id"], record.position, r[
                    "entity"
                ], r.found_under, len(value), frozen(value)

    def snapshot_scan(self):
        for entity, dated in self.entities.items():
            if not dated and not count_failed(self.run(entity)):
                for row_no, r in enumerate(collect_records(self.run(entity))):
                    metadata = entity, row_no, r.source["response_id"], r.position
                    yield *metadata, r.member("state", "string"), len(r.value), frozen(
                        r.value
                    )

    def windowed_scan(self):
        for entity in self._dated():
            by_window = group_by(
                self.run(entity), lambda r: r.fields("date_begin date_end")
            )
            for window_no in range(42):
                begin = date(2023, 1, 1) + timedelta(30 * window_no)
                window = begin, min(begin + timedelta(29), date(2026, 6, 1))
                total = len(by_window[window])
                n_failed = count_failed(by_window[window])
                n_records = len(collect_records(by_window[window]))
                checks = {
                    "missing": not total,
                    "failed": n_failed == total,
                    "incomplete": n_failed,
                    "empty": not n_records,
                }
                status = next(
                    (status for status, applies in checks.items() if applies), "ok"
                )
                yield entity, window_no, *window, total, n_failed, n_records, status

    def union_windows(self):
        for row_no, r in enumerate(collect_records(self.run("order"))):
            numbers = r.member("order_id", "integer"), r.member(
                "Total Amount", "number"
            )
            strings = (
                r.member(name, "string")
                for name in ("legacy_no", "delivery-zone", "promo_code")
            )
            yield row_no, r.source["response_id"], r.source[
                "date_begin"
            ], *numbers, *strings

    def resume_extract_after_stop(self):
        for entity in self._dated():
            successful = [
                response for response in self.run(entity) if not response.failure
            ]
            deduped_counts = Counter(
                group[0].source["date_begin"]
                for group in group_by_dedup_key(entity, collect_records(successful))[1]
            )
            for begin, responses in group_by(
                successful, lambda r: r["date_begin"]
            ).items():
                yield entity, begin, len(responses), len(
                    collect_records(responses)
                ), deduped_counts[begin]

    def backfill_failed_windows(self):
        for entity in self._dated():
            retries_by_response = group_by(
                self.run(entity, "retry"), lambda r: r["retry_of"]
            )
            for failed_response in (
                response for response in self.run(entity) if response.failure
            ):
                retries = retries_by_response[failed_response["response_id"]]
                successful_retries = [
                    (r["response_id"], len(r.records), "repaired")
                    for r in retries
                    if not r.failure
                ]
                result = (
                    successful_retries[0]
                    if successful_retries
                    else (None, 0, "still_failed" if retries else "not_retried")
                )
                yield *failed_response.fields(
                    "response_id entity filial_id date_begin"
                ), len(retries), *result

    def stream_response_ingest(self):
        for r in collect_records(self.responses):
            metadata = (
                r.source["response_id"],
                r.position,
                r.source["entity"],
                r.source["fetched_at"],
            )
            n_children = sum(
                len(get_object_elements(value)) for value in r.value.values()
            )
            yield *metadata, r.member("state", "string"), n_children, frozen(r.value)

    def stream_feed_health(self):
        def get_entity_hour(response):
            return response["entity"], response["fetched_at"].replace(
                minute=0, second=0, microsecond=0
            )

        for key, group in group_by(self.responses, get_entity_hour).items():
            n_empty = sum(not r.failure and not r.records for r in group)
            n_bytes = sum(len((r["body"] or "").encode()) for r in group)
            yield *key, len(group), count_failed(group), n_empty, len(
                collect_records(group)
            ), n_bytes

    def monthly_active_revenue(self):
        def get_order_month(order):
            order_date = parse_timestamp(order.value.get("order_date"))
            return order_date.isoformat()[:7] if order_date else "unknown"

        order_groups = group_by(
            collect_records(self.run("order")),
            lambda r: frozen(r.value.get("order_id")),
        ).values()
        orders = [
            r
            for r in active_if_any([group[0] for group in order_groups])
            if get_object_elements(r.value.get("products"))
        ]
        for month, group in group_by(orders, get_order_month).items():
            lines = [
                line
                for order in group
                for line in get_object_elements(order.value["products"])
            ]
            qty_price_pairs = [
                (
                    of_type_or_none("number", line.get("quantity")),
                    of_type_or_none("number", line.get("price")),
                )
                for line in lines
            ]
            yield month, len(group), len(lines), sum(
                (
                    qty * price
                    for qty, price in qty_price_pairs
                    if None not in (qty, price)
                ),
                0.0,
            )

    def _declared(self, entity, schema):
        """Return the entity's records, with values that do not match the declared schema set to null."""
        records = [Record(record.value) for record in collect_records(self.run(entity))]
        for record in records:
            record.cells.update(
                {
                    name: of_type_or_none(dtype, record.cells.get(name))
                    for name, dtype in schema.items()
                }
            )
        return records

    def sync_dated_entity(self):
        schema = {"order_id": "integer", "state": "string", "order_date": "string"}
        schema |= {"Total Amount": "number", "customer.id": "integer"}
        orders = active_if_any(
            [
                group[0]
                for group in group_by_column(
                    self._declared("order", schema), "order_id"
                ).values()
            ]
        )
        columns = dense_columns(orders)
        for order in orders:
            order_id, state, order_date, total, customer_id, products = (
                order.cells.get(name) if name in columns else None
                for name in (*schema, "products")
            )
            n_charges = sum(
                len(get_object_elements(line.get("charges")))
                for line in get_object_elements(products)
            )
            yield order_id, state, parse_timestamp(order_date), total, customer_id, len(
                get_object_elements(products)
            ), n_charges

    def sync_snapshot_entity(self):
        if count_failed(self.run("legal_person")):
            return
        schema = {"id": "integer"} | dict.fromkeys(
            ("name", "state", "register_date", "address.city"), "string"
        )
        persons = active_if_any(self._declared("legal_person", schema))
        columns = dense_columns(persons)
        for person in (
            [group[-1] for group in group_by_column(persons, "id").values()]
            if "id" in columns
            else persons
        ):
            person_id, name, state, register_date, city, *arrays = (
                person.cells.get(name) if name in columns else None
                for name in (*schema, "bank_accounts", "contact.phones")
            )
            yield person_id, name, state, parse_timestamp(register_date), city, *(
                len(get_object_elements(array)) for array in arrays
            )

    def sync_keyless_entity(self):
        visits = [
            group[0]
            for group in group_by(
                collect_records(self.run("visit")), lambda r: frozen(r.value)
            ).values()
        ]
        columns = dense_columns(visits)
        visit_rows = [
            {name: visit.cells.get(name) for name in columns} for visit in visits
        ]
        steps = [
            (row_no, step)
            for row_no, visit in enumerate(visit_rows)
            for step in get_object_elements(visit.get("steps"))
        ]
        answers = [
            (n, answer)
            for n, (_, step) in enumerate(steps)
            for answer in get_object_elements(step.get("answers"))
        ]
        for row_no, (step_no, answer) in enumerate(answers):
            visit_no, step = steps[step_no]
            strings = (
                of_type_or_none("string", text)
                for text in (
                    step.get("kind"),
                    answer.get("question"),
                    answer.get("reply"),
                )
            )
            yield row_no, step_no, visit_no, parse_timestamp(
                visit_rows[visit_no].get("visit_date")
            ), *strings

    def sync_all(self, run_mode="full"):
        for entity, dated in self.entities.items():
            result = expected_sync_counts(entity, dated, self.run(entity, run_mode))
            if isinstance(result, str) or not result:
                yield entity, "", "failed" if result else "empty", 0
            else:
                yield from (
                    (entity, table, "ok", n_rows) for table, n_rows in result.items()
                )

    def sync_to_database(self):
        for entity, dated in self.entities.items():
            tables = expected_sync_tables(entity, dated, self.run(entity))
            for name, table in () if isinstance(tables, str) else tables.items():
                date_cols, column_values = (
                    () if table.parent else date_columns(table.rows)
                ), collect_column_values(table.rows)
                for column in (
                    table.columns
                    - table.arrays
                    - {table.parent and f"{table.parent.name}_row_id"}
                ):
                    non_null = [
                        value
                        for value in column_values[column]
                        if column not in date_cols or parse_timestamp(value)
                    ]
                    yield name, stored(column), len(table.rows), len(non_null)

    def evolve_stored_families(self):
        for entity, records in self.logged.items():
            batches = dict(
                sorted(
                    group_by(records, lambda r: r.source["received_at"].year).items()
                )
            )
            key = detect_key(
                DEDUP_LAST_KEYS, entity, collect_column_values(batches[min(batches)])
            )
            final_tables = collect_scalar_values(
                entity,
                (
                    [group[-1] for group in group_by_column(records, key).values()]
                    if key
                    else records
                ),
            )
            tables_by_year = {
                year: collect_scalar_values(entity, batch)
                for year, batch in batches.items()
            }
            for table, (_, columns) in collect_scalar_values(entity, records).items():
                n_rows, final_values = final_tables[table]
                for name, values in columns.items():
                    first_year = min(
                        year
                        for year, tables in tables_by_year.items()
                        if name in tables[table][1]
                    )
                    types = (
                        t
                        for t in ("integer", "number", "boolean")
                        if all(of_type_or_none(t, v) is not None for v in values)
                    )
                    yield entity, table, name, first_year, next(
                        types, "text"
                    ), n_rows, len(final_values.get(name, ()))

    def sync_lookback(self):
        return self.sync_all("lookback")

    def sync_entity(self):
        return (row for row in self.sync_all() if row[0] == "order")

    def sync_daily_with_retry(self):
        for entity, dated in self.entities.items():
            result = expected_sync_counts(entity, dated, self.run(entity))
            attempts = 2 if isinstance(result, str) else 1
            if result == "responses" and self.run(entity, "retry"):
                result = expected_sync_counts(entity, dated, self.run(entity, "retry"))
            if isinstance(result, str):
                yield entity, attempts, "failed", 0
            else:
                yield entity, attempts, "ok" if result else "empty", next(
                    iter(result.values()), 0
                )

    def stage_counts(self):
        for entity, dated in self.entities.items():
            extracted = (
                collect_records(self.run(entity))
                if dated or not count_failed(self.run(entity))
                else []
            )
            deduped = (
                [group[0] for group in group_by_dedup_key(entity, extracted)[1]]
                if dated
                else extracted
            )
            active, columns, rows = clean(entity, deduped)
            removed = [
                len(before) - len(after)
                for before, after in pairwise((extracted, deduped, active, rows))
            ]
            n_dropped = len(collect_column_values(deduped)) - len(columns)
            n_children = sum(
                len(get_object_elements(row.cells.get(name)))
                for row in rows
                for name in columns
            )
            yield entity, len(extracted), *removed[:2], n_dropped, removed[2], len(
                rows
            ), n_children

    def transform_entity(self):
        _, columns, rows = clean("order", self.logged.get("order", []))
        date_cols = date_columns(rows)
        for table in Table("order", rows, columns).family():
            for row_no, row in enumerate(table.rows):
                cells = {
                    name: row.cells.get(name) for name in table.columns - table.arrays
                }
                cells |= (
                    {f"{table.parent.name}_row_id": row.link} if table.parent else {}
                )
                for name, value in cells.items():
                    text = (
                        json.dumps(value)
                        if isinstance(value, bool)
                        else of_type_or_none("string", value)
                    )
                    is_date = not table.parent and name in date_cols
                    typed_values = (
                        (None, None, parse_timestamp(value))
                        if is_date
                        else (text, of_type_or_none("number", value), None)
                    )
                    if typed_values != (None, None, None):
                        yield table.name, row_no, name, *typed_values

    def normalize_nested(self):
        for entity, records in self.logged.items():
            for table in list(
                Table(entity, records, set(collect_column_values(records))).family()
            )[1:]:
                for row_no, row in enumerate(table.rows):
                    is_integral = kind(row.link) == "number" and row.link == int(
                        row.link
                    )
                    parent_id = (
                        str(int(row.link))
                        if is_integral
                        else of_type_or_none("string", row.link)
                    )
                    n_cells = sum(
                        kind(value) not in (None, "array")
                        for value in row.cells.values()
                    )
                    yield entity, table.name, row_no, table.depth, table.parent.key, parent_id, n_cells

    def infer_record_schema(self):
        def collect_paths(values_by_path, path, value):
            values_by_path[path] += [] if value is None else [value]
            for name, child in value.items() if isinstance(value, dict) else ():
                collect_paths(values_by_path, f"{path}.{name}", child)
            for element in value if isinstance(value, list) else ():
                collect_paths(values_by_path, f"{path}[]", element)

        for entity, records in self.logged.items():
            values_by_path = defaultdict(list)
            for record in records:
                for name, value in record.value.items():
                    collect_paths(values_by_path, name, value)
            for path, values in values_by_path.items():
                kinds = set(map(kind, values))
                if kinds == {"number"}:
                    inferred = "bigint" if all(map(is_integer, values)) else "double"
                elif len(kinds) > 1:
                    inferred = "mixed" if kinds & {"object", "array"} else "string"
                else:
                    inferred = min(kinds, default="null")
                yield entity, path, inferred, len(values)

    def read_declared_schema(self):
        schema = {"cashin_id": "integer", "person_id": "integer", "amount": "number"}
        schema |= {"Payment Type": "string", "posted": "boolean"}
        for row in (row for row in self.log if row["entity"] == "cashin"):
            value = parse_json(row["payload"])
            if not isinstance(value, dict):
                yield row["seq"], "not_a_record", *[None] * 6
                continue
            parsed = {
                name: of_type_or_none(dtype, value.get(name))
                for name, dtype in schema.items()
            }
            invalid_fields = [
                n
                for n in schema
                if parsed[n] is None and (n == "cashin_id" or value.get(n) is not None)
            ]
            yield row["seq"], "invalid" if invalid_fields else "ok", ",".join(
                invalid_fields
            ) or None, *parsed.values()

    def detect_keys(self):
        for entity, records in self.logged.items():
            detected_keys = (
                detect_key(keys, entity, collect_column_values(records))
                for keys in (DEDUP_LAST_KEYS, LINK_KEYS)
            )
            yield entity, len(records), group_by_dedup_key(entity, records)[
                0
            ], *detected_keys

    def dedup_first(self):
        for entity, records in self.logged.items():
            key, groups = group_by_dedup_key(entity, records)
            yield from (
                (group[0].seq, entity, key, group[0].source["payload"], len(group))
                for group in groups
            )

    def dedup_records(self):
        for entity, records in self.logged.items():
            for group in group_by(
                records, lambda record: frozen(record.value)
            ).values():
                yield group[0].seq, entity, group[0].source["payload"], len(
                    group
                ), group[-1].seq

    def dedup_last(self):
        for entity, records in self.logged.items():
            key = detect_key(DEDUP_LAST_KEYS, entity, collect_column_values(records))
            for group in (
                group_by_column(records, key).values()
                if key
                else ([record] for record in records)
            ):
                yield group[-1].seq, entity, key, group[-1].source["payload"], len(
                    group
                ) - 1

    def filter_active(self):
        for entity, records in self.logged.items():
            yield from (
                (r.seq, entity, r.active, r.member("state", "string"))
                for r in active_if_any(records)
            )

    def drop_sparse_columns(self):
        for entity, records in self.logged.items():
            dense_cols = dense_columns(records)
            for record in records:
                non_null_cols = {
                    name for name, value in record.cells.items() if value is not None
                }
                yield record.seq, entity, sorted(non_null_cols & dense_cols), sorted(
                    non_null_cols - dense_cols
                )

    def coerce_dates(self):
        for entity, records in self.logged.items():
            for name in date_columns(records):
                cells = ((record.seq, record.cells.get(name)) for record in records)
                yield from (
                    (seq, name, entity, text, parse_timestamp(text))
                    for seq, text in cells
                    if text is not None
                )

    def normalize_columns(self):
        name_counts = Counter(
            (entity, stored(name)) for entity, _, name, _ in self._logged_columns()
        )
        for entity, _, name, values in self._logged_columns():
            yield entity, name, stored(name), name_counts[
                entity, stored(name)
            ] > 1, len(values)

    def null_profile(self):
        for entity, records, name, values in self._logged_columns():
            total = len(records)
            n_null = len(records) - len(values)
            yield entity, name, total, n_null, n_null / total, n_null * 100 >= total * 99

    def shape_profile(self):
        for entity, records in self.logged.items():
            for name in {name for record in records for name in record.value}:
                kind_counts = Counter(
                    filter(None, (kind(record.value.get(name)) for record in records))
                )
                checks = {
                    "all_null": not kind_counts,
                    "any_array": kind_counts["array"],
                    "any_object": kind_counts["object"],
                }
                checks |= {"all_string": set(kind_counts) == {"string"}, "scalar": True}
                counts = (
                    kind_counts[name]
                    for name in ("string", "number", "boolean", "object", "array")
                )
                yield entity, name, *counts, next(
                    shape for shape, applies in checks.items() if applies
                )

    def key_candidate_audit(self):
        for entity, records, name, values in self._logged_columns():
            if detect_key(DEDUP_FIRST_KEYS, entity, [name]):
                groups = group_by_column(records, name).values()
                conflict_counts = [
                    len({frozen(record.value) for record in group}) - 1
                    for group in groups
                ]
                key_stats = (
                    len(records),
                    len(records) - len(values),
                    len(groups),
                    max(map(len, groups)),
                )
                yield entity, name, *key_stats, sum(map(bool, conflict_counts)), sum(
                    conflict_counts
                )

    def date_parse_audit(self):
        for entity, _, name, values in self._logged_columns():
            strings = [value for value in values if isinstance(value, str)]
            dates = [
                (text, parse_timestamp(text))
                for text in strings
                if parse_timestamp(text)
            ]
            n_ambiguous = sum(
                "." in text and ts.day <= 12 and ts.day != ts.month
                for text, ts in dates
            )
            if "date" in name.lower() and strings and len(strings) == len(values):
                status = {len(strings): "clean", 0: "wiped"}.get(len(dates), "lossy")
            else:
                status = "missed" if dates else "ignored"
            if dates or "date" in name.lower():
                yield entity, name, len(strings), len(values) - len(strings), len(
                    dates
                ), n_ambiguous, status

    def unnest_loss_audit(self):
        for entity, records, name, values in self._logged_columns():
            if arrays := [value for value in values if isinstance(value, list)]:
                kind_counts = Counter(
                    kind(element) for array in arrays for element in array
                )
                key = detect_key(LINK_KEYS, entity, collect_column_values(records))
                link_counts = Counter()
                for value, group in (
                    group_by_column(records, key).items() if key else ()
                ):
                    link_issue = (
                        "unlinked"
                        if value is None
                        else "ambiguous" if len(group) > 1 else "not at all"
                    )
                    link_counts[link_issue] += sum(
                        len(get_object_elements(record.cells.get(name)))
                        for record in group
                    )
                dropped_counts = (
                    kind_counts.total() - kind_counts["object"] - kind_counts[None],
                    kind_counts[None],
                    len(values) - len(arrays),
                )
                yield entity, name, kind_counts["object"], *dropped_counts, link_counts[
                    "unlinked"
                ], link_counts["ambiguous"]

    def schema_drift(self):
        def infer_column_types(records):
            return {
                name: ",".join(sorted(set(map(kind, v)))) or None
                for name, v in collect_column_values(records).items()
            }

        for entity, records in self.logged.items():
            by_month = group_by(
                records,
                lambda record: record.source["received_at"].date().replace(day=1),
            )
            for prev_month, month in pairwise(sorted(by_month)):
                before = infer_column_types(by_month[prev_month])
                after = infer_column_types(by_month[month])
                for name in before | after:
                    old, new = before.get(name), after.get(name)
                    if old != new:
                        yield entity, month, name, old, new, (
                            "retyped" if old and new else "added" if new else "removed"
                        )

    def record_change_log(self):
        for entity, records in self.logged.items():
            key = detect_key(LINK_KEYS, entity, collect_column_values(records))
            histories = (
                versions
                for value, versions in group_by_column(records, key).items()
                if value is not None
            )
            for before, after in (
                pair for versions in histories for pair in pairwise(versions)
            ):
                for name in before.cells | after.cells:
                    old = frozen(before.cells.get(name))
                    new = frozen(after.cells.get(name))
                    if old != new:
                        change = (
                            "changed" if old and new else "set" if new else "cleared"
                        )
                        yield after.seq, name, entity, before.seq, change

    def stream_schema_watch(self):
        for entity, records in self.logged.items():
            cells = (
                (name, kind(value), r.source)
                for r in records
                for name, value in r.cells.items()
            )
            for (name, json_kind), group in group_by(
                cells, lambda cell: cell[:2]
            ).items():
                timestamps = [source["received_at"] for _, _, source in group]
                if json_kind:
                    yield entity, name, json_kind, len(group), group[0][2]["seq"], min(
                        timestamps
                    ), max(timestamps)

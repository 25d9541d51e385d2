"""Generate a small landing zone in which nearly every row is an edge case.

All data is synthetic, including the malformed JSON and the error pages.
"""

from __future__ import annotations

import json
import random
from datetime import date, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

TEXTS = [
    "",
    " x ",
    "null",
    "[1]",
    'q"uo,te',
    "back\\slash\t",
    "a\r\nb",
    "a\rb",
    "Тошкент 🚚",
    "1.0,",
    "#x",
    "\x01",
]
STATES = ["A", "A", "A", "A", "a", "P", " A", "А", "", None]
DATE_TEXTS = [
    *(
        "05.03.2024",
        "5.3.2024 7:05",
        "06.03.2024",
        "10.03.2024 02:30:00",
        "2024-03-08",
        "2024-03-09T23:59:59",
    ),
    *(
        "02.05.2026",
        "31.05.2026 23:59",
        "2026-06-01 12:00:00",
        "02.06.2026",
        "31.12.2022",
        "01.01.1500",
    ),
    *(
        "31.02.2024",
        "05.03.24",
        " 05.03.2024",
        "05.03.2024\n",
        "2024-3-5",
        "05.03.2024 24:00",
        "",
        None,
    ),
]
AMOUNTS = [None, 0.0, 0.005, -0.125, 1.005, 2.5, 10.0, 12.5, 1e9, -7.0]
CODES = ["P-1", "p-1", "P-1 ", "P-2", "P-3", "", None]
# Timestamps around the start of the lookback window and a daylight saving time transition.
TIMESTAMPS = [
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 4, 9, 2, 30),
    datetime(2025, 8, 1),
    datetime(2026, 5, 2),
]

DATED_ENTITIES = [
    "order",
    "visit",
    "cashin",
    "return",
    "Stock-Input",
    "deep",
    "clash",
    "silent",
    "hollow",
]
SNAPSHOT_ENTITIES = ["legal_person", "group", "broken", "healed", "unanswered"]


class RawJson(str):
    """JSON text that is serialized verbatim, for example to preserve a number's notation."""


KEYS = [
    *range(25),
    RawJson("7.0"),
    RawJson("7e0"),
    "7",
    "",
    2**53,
    2**53 + 1,
    2**64,
    1.5,
    True,
    None,
    {"x": 1},
    {"x": 2},
]
NUMBERS = [
    1,
    100,
    RawJson("1e2"),
    RawJson("100.0"),
    RawJson("1.5e-7"),
    RawJson("0.00000015"),
    RawJson("-0.0"),
    0,
    2.5,
]


class EdgeCaseGenerator:
    def __init__(self, seed):
        self.random = random.Random(seed)

    def pick(self, *options):
        return self.random.choice(options)

    def maybe(self, value, probability=0.85):
        return value if self.random.random() < probability else None

    def list_of(self, factory):
        return self.maybe(
            [self.maybe(factory()) for _ in range(self.pick(0, 1, 1, 2, 4))]
        )

    def json_array(self, factory):
        if self.random.random() < 0.15:
            return self.pick("n/a", None, 3, {"inner": [factory()]})
        return [
            self.pick(
                factory(), factory(), factory(), factory(), {}, None, 4, [factory()]
            )
            for _ in range(self.pick(0, 1, 3))
        ]

    def some_of(self, fields):
        return {
            name: value for name, value in fields.items() if self.random.random() < 0.9
        }

    def scalar(self):
        return self.pick(*TEXTS, *NUMBERS, True, False, None)

    def dump(self, value):
        """Serialize ``value`` to JSON, randomizing key order and non-ASCII escaping."""
        if isinstance(value, RawJson):
            return value
        if isinstance(value, list):
            return "[" + self.pick(",", ", ").join(map(self.dump, value)) + "]"
        if isinstance(value, dict):
            fields = self.random.sample(list(value.items()), len(value))
            return (
                "{"
                + ",\n".join(
                    f"{self.dump(name)}:{self.dump(field_value)}"
                    for name, field_value in fields
                )
                + "}"
            )
        return json.dumps(value, ensure_ascii=self.pick(True, False))

    def tree(self, depth):
        node = {
            "code": self.pick(*KEYS),
            "a": {"b": {"c": {"d": {"e": self.scalar(), "none": {}}}}},
        }
        return self.some_of(
            {**node, "sub": [self.tree(depth - 1)] * self.pick(1, 1, 2)}
            if depth
            else node
        )

    def record(self, entity):
        pick = self.pick
        array = self.json_array
        some_of = self.some_of
        key = pick(*KEYS)
        state = pick(*STATES, 1, {"state": "A"})
        date_text = pick(*DATE_TEXTS)

        def make_line_item():
            charges = array(
                lambda: some_of(
                    {
                        "kind": pick(*TEXTS),
                        "rate": pick(*NUMBERS),
                        "at": {"date": date_text},
                    }
                )
            )
            amounts = {"quantity": pick(*NUMBERS, "3"), "price": pick(*NUMBERS, None)}
            return some_of(
                {
                    **amounts,
                    "state": "P",
                    "ship_date": date_text,
                    "order_row_id": -1,
                    "charges": charges,
                }
            )

        def make_step():
            answers = array(
                lambda: some_of(
                    {"question": pick(*TEXTS), "reply": pick("yes", 1, ["no"], None)}
                )
            )
            return some_of({"kind": self.scalar(), "answers": answers})

        if entity == "order":
            customer = pick(
                {"id": pick(*KEYS), "terms": {"due_date": pick(*DATE_TEXTS)}},
                {"id": 5},
                "n/a",
                {},
            )
            fields = {
                **{
                    "order_id": pick(key, self.random.randrange(500)),
                    "state": state,
                    "order_date": date_text,
                },
                **{
                    "Total Amount": pick(*NUMBERS, "12.50"),
                    "customer": customer,
                    "updated_by": "clerk",
                },
                **{
                    "end_date": pick(date_text, 20240305),
                    "products": array(make_line_item),
                    "tags": pick(["x"], []),
                },
                **{
                    "legacy_no": self.scalar(),
                    "delivery-zone": self.scalar(),
                    'it\'s "`odd`" ${x}': self.scalar(),
                },
            }
            if self.random.random() < 0.006:
                fields |= {"gifts": [{"n": 1}], "promo_code": "P"}
        elif entity == "visit":
            fields = {"visit_date": date_text, "extra": pick(*NUMBERS, None, [[1]])}
            fields |= pick({}, {"steps": array(make_step)})
        elif entity == "cashin":
            fields = {
                "cashin_id": key,
                "deal_id": pick(*KEYS),
                "person_id": self.scalar(),
                "state": "P",
            }
            fields |= {
                "amount": self.scalar(),
                "Payment Type": self.scalar(),
                "posted": pick(True, "Y", None, []),
            }
        elif entity == "legal_person":
            fields = {
                "id": key,
                "code": pick(*CODES),
                "name": self.scalar(),
                "state": state,
                "register_date": date_text,
            }
            fields |= {
                "fax": None,
                "address": pick({"city": self.scalar()}, None, "n/a"),
            }
            fields |= {
                "bank_accounts": array(lambda: {"n": 1}),
                "contact": {"phones": array(lambda: {"n": 2})},
            }
        elif entity == "deep":
            fields = {"deep_id": {"not": "a key"}, **self.tree(pick(0, 1, 5))}
        elif entity == "clash":
            fields = {
                "id": key,
                pick("Van", "van"): 1,
                **pick({"İ.ΑΣ": 1}, {"İ": {"ΑΣ": 2}}, {"İ ΑΣ": 3}),
            }
        elif entity == "hollow":
            fields = pick({}, {"empty": {}}, {"nothing": None})
        else:
            fields = {
                pick("id", "id", "code"): key,
                "deal_id": pick(*KEYS),
                "state": state,
            }
            fields |= {
                "Line Items/x": array(
                    lambda: {"id": pick(*KEYS), "parts": array(lambda: {"n": 1})}
                )
            }
        return some_of(fields)

    def body(self, entity, n_records):
        records = [
            self.pick(*[self.record(entity)] * 8, None, [{}]) for _ in range(n_records)
        ]
        decoy = [{"decoy": 1}]
        envelopes = (
            records,
            {entity: records, "data": decoy},
            {"data": "[1]", "rows": records, "list": decoy},
            {"result": {"items": decoy}, "items": records},
            {"z": records, "a": records[:1], "n": 1},
        )
        return self.dump(self.pick(*envelopes))

    def failure(self, body):
        return self.pick(
            {"status": None, "error": "read timed out", "body": None},
            {"status": None},
            {"error": ""},
            {"status": 400},
            *(
                {"body": text}
                for text in (
                    None,
                    "",
                    " ",
                    "<html>",
                    body[:-1],
                    body + " x",
                    body + "," + body,
                )
            ),
        )

    def feed_responses(self):
        rows = []

        def add_response(entity, run_mode, should_fail, **fields):
            begin = date(2023, 1, 1) + timedelta(30 * self.pick(0, 1, 24, 25, 41))
            end = min(begin + timedelta(29), date(2026, 6, 1))
            begin, end = self.pick(*[(begin, end)] * 6, (begin, begin), (None, None))
            body = self.pick(
                *[self.body(entity, self.pick(0, 2, 6, 12))] * 9,
                self.pick("null", "0", "{}", '"[]"'),
            )
            row = {
                "entity": entity,
                "filial_id": self.pick(1, 2),
                "run_mode": run_mode,
                "status": 200,
                "body": body,
            }
            row |= {
                "fetched_at": self.moment(),
                **(
                    {"date_begin": begin, "date_end": end}
                    if entity in DATED_ENTITIES
                    else {}
                ),
            }
            rows.append(
                {**row, **fields, **(self.failure(body) if should_fail else {})}
            )

        for run_mode in ("full", "lookback"):
            for entity in [*DATED_ENTITIES, "unregistered"]:
                for _ in range({"order": 70, "visit": 16, "silent": 0}.get(entity, 6)):
                    add_response(entity, run_mode, self.random.random() < 0.2)
            for entity in SNAPSHOT_ENTITIES:
                for index in range(10 if entity == "legal_person" else 3):
                    add_response(
                        entity, run_mode, index == 1 and entity in SNAPSHOT_ENTITIES[2:]
                    )
        for entity, should_fail in (
            ("broken", False),
            ("broken", True),
            ("healed", False),
            ("healed", False),
        ):
            add_response(entity, "retry", should_fail)
        ids = self.random.sample(range(-50, 5_000), 600)
        for index, row in list(enumerate(rows[:110])):
            for _ in range(self.pick(0, 1, 2)):
                add_response(
                    self.pick(*[row["entity"]] * 5, "deep"),
                    "retry",
                    self.pick(True, False),
                    retry_of=ids[index],
                )
        return [
            {**row, "response_id": response_id}
            for row, response_id in zip(rows, ids, strict=False)
        ]

    def moment(self):
        return self.pick(*TIMESTAMPS) + timedelta(
            microseconds=self.pick(0, 0, 1, -1, 1_999_999, 86_400_000_000)
        )

    def landed(self, n_rows, factory, twice=False):
        """Generate rows with non-contiguous ``seq`` values and some repeated payloads. ``twice`` adds exact duplicates."""
        rows = []
        for seq in self.random.sample(
            [*range(-20, 10 * n_rows), *range(2**62, 2**62 + n_rows)], n_rows
        ):
            fields = (
                self.random.choice(rows)
                if rows and self.random.random() < 0.2
                else factory()
            )
            rows.append(
                {
                    "filial_id": self.pick(1, 1, 2),
                    **fields,
                    "seq": seq,
                    "received_at": self.moment(),
                }
            )
        return rows + (rows[: n_rows // 10] if twice else [])

    def feed_record(self):
        entity = self.pick(
            *["order"] * 6,
            "visit",
            "visit",
            "cashin",
            "legal_person",
            *DATED_ENTITIES[3:7],
            "hollow",
        )
        text = self.dump(self.record(entity))
        payload = self.pick(
            *[text] * 30, None, "", "17", f"[{text}]", text[:-1], text + "}"
        )
        return {"entity": entity, "payload": payload}

    def goods(self):
        return {
            "product_code": self.pick(*CODES),
            "quantity": self.pick(*AMOUNTS),
            "price": self.pick(*AMOUNTS[:8]),
        }

    def an_id(self, upper_bound):
        return self.pick(
            *[self.random.randrange(upper_bound)] * 8, None, 2**63 - 1, -(2**63)
        )

    def order(self):
        pick, maybe = self.pick, self.maybe

        def make_line_item():
            charges = self.list_of(
                lambda: {"kind": maybe(pick(*TEXTS)), "rate": pick(*AMOUNTS)}
            )
            return pick(
                *[
                    {
                        "line_no": 1,
                        "ship_date": pick(*DATE_TEXTS),
                        "charges": charges,
                        **self.goods(),
                    }
                ]
                * 9,
                {},
            )

        terms = maybe({"priority": pick("low", "high", None), "due_days": maybe(7)})
        return {
            **{
                "order_id": pick(3, self.an_id(150), self.an_id(150)),
                "person_id": self.an_id(12),
            },
            **{
                "state": pick(*STATES),
                "total_amount": pick(*AMOUNTS),
                "note": maybe(pick(*TEXTS)),
            },
            **{
                "order_date": pick(*DATE_TEXTS),
                "delivery_date": pick(*DATE_TEXTS),
                "updated_by": None,
            },
            "customer": maybe(
                {"name": maybe(pick(*TEXTS)), "address": self.address(), "terms": terms}
            ),
            "tags": self.list_of(lambda: pick(*TEXTS)),
            "products": self.list_of(make_line_item),
        }

    def address(self):
        return self.maybe(
            {
                "region": self.pick("North", "North", "North", "north", None),
                "city": "Ashby",
            }
        )

    def document(self, name):
        return {
            **{
                f"{name}_id": self.an_id(90),
                "order_id": self.pick(3, self.an_id(150), self.an_id(150)),
            },
            **{"state": self.pick(*STATES), f"{name}_date": self.pick(*DATE_TEXTS)},
        }

    def person(self):
        person_id = self.an_id(40)
        parent_id = self.pick(
            *[person_id and person_id - 1 if person_id and 0 < person_id < 40 else None]
            * 5,
            person_id,
            self.an_id(50),
        )
        return {
            **{
                "person_id": person_id,
                "parent_person_id": parent_id,
                "state": self.pick("A", "A", "A", None),
            },
            "snapshot_date": self.pick(
                date(2023, 1, 1), date(2024, 3, 6), date(2024, 3, 9), date(2026, 6, 1)
            ),
            "code": self.pick(
                *[f"C{person_id}"] * 12, "", None, str(self.random.randrange(12))
            ),
            "tax_no": self.pick(*[None] * 12, "", str(self.random.randrange(12))),
            **{
                "person_name": "Shop",
                "address": self.address(),
                "phones": self.pick(None, [], ["1", None], ["1"]),
            },
        }

    def tables(self):
        pick = self.pick
        maybe = self.maybe
        list_of = self.list_of

        def make_return():
            return {
                **self.document("return"),
                "reason": maybe(pick(*TEXTS)),
                "products": list_of(self.goods),
            }

        def make_payment():
            details = {
                "amount": pick(*AMOUNTS),
                "posted": pick(True, False, None),
                "note": maybe(pick(*TEXTS)),
            }
            return {
                **self.document("cashin"),
                **details,
                "payment_type": maybe(pick(*TEXTS)),
            }

        def make_visit():
            steps = list_of(
                lambda: {
                    "kind": "photo",
                    "answers": list_of(lambda: {"reply": maybe("no")}),
                }
            )
            participants = {
                "person_id": self.an_id(12),
                "agent_code": pick("AG1", "AG2", "", None),
            }
            return {**participants, "visit_date": pick(*DATE_TEXTS), "steps": steps}

        def make_stock_balance():
            stock_keys = {
                "warehouse_code": pick("W1", "", None),
                "batch_no": pick("01", "1", None),
            }
            return {
                **stock_keys,
                **self.goods(),
                "balance_date": pick(*DATE_TEXTS[:6], ""),
                "input_price": pick(2.5, None),
            }

        def make_product():
            prices = list_of(
                lambda: {
                    "begin_date": pick(*DATE_TEXTS[:6], ""),
                    "price": pick(*AMOUNTS),
                }
            )
            return {
                "code": pick(*CODES),
                "state": pick(*STATES),
                "group_name": maybe(pick(*TEXTS)),
                "prices": prices,
            }

        catalog_entries = [
            ("depot", "stock_balance_records", "BASE TABLE"),
            ("public", "cashin_records", "BASE TABLE"),
            ("Public", "return_records", "BASE TABLE"),
            ("../up [*]", "feed_entities", "BASE TABLE"),
            ("public", "order_records", "BASE TABLE"),
            ("public", "Public_return_records", "BASE TABLE"),
            ("sales", "cashin_records", "base table"),
            ("pg_catalog", "cashin_records", "BASE TABLE"),
            ("public", "feed_entities", "VIEW"),
        ]
        return {
            "feed_entities": [
                {
                    "entity": name,
                    "entity_no": index,
                    "dated": name in DATED_ENTITIES,
                    "endpoint": f"/feeds/{name}",
                }
                for index, name in enumerate(DATED_ENTITIES + SNAPSHOT_ENTITIES)
            ],
            "feed_responses": self.feed_responses(),
            "feed_records": self.landed(700, self.feed_record),
            "order_records": self.landed(300, self.order),
            "return_records": self.landed(80, make_return, twice=True),
            "cashin_records": self.landed(200, make_payment, twice=True),
            "visit_records": self.landed(150, make_visit),
            "stock_balance_records": self.landed(200, make_stock_balance, twice=True),
            "person_snapshots": self.landed(300, self.person),
            "product_records": self.landed(12, make_product),
            "stored_tables": [
                {"table_schema": s, "table_name": n, "table_type": t}
                for s, n, t in catalog_entries
            ],
        }


def write_edge_case_tables(output_dir, schema_dir, seed=0, empty=False):
    """Write edge-case tables using the schemas in ``schema_dir``. If ``empty``, populate only the metadata tables."""
    for name, rows in EdgeCaseGenerator(seed).tables().items():
        output_rows = (
            rows if not empty or name in ("feed_entities", "stored_tables") else []
        )
        table = pa.Table.from_pylist(
            output_rows, pq.read_schema(f"{schema_dir}/{name}.parquet")
        )
        pq.write_table(table, f"{output_dir}/{name}.parquet")

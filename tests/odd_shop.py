"""A small synthetic shop dataset covering the edge cases its schemas allow.

The data is skewed towards one transaction, one item and one duplicated row. Every nullable column
has nulls, numbers include NaN and both infinities, and the text files are deliberately malformed.
Purchases and taps still follow a pattern, so that the models have a signal to learn.
"""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import INFINITY, NAN

EDGE_CASE_IDS = [
    "7",
    "007",
    "7 ",
    "",
    " ",
    "#END#",
    "_7",
    "a,b",
    "a|b",
    'q"',
    "a\\1",
    "ｚ",
    "🧺",
]
ITEMS = EDGE_CASE_IDS + [f"item{i}" for i in range(107)]
NUM_CATEGORIES = 12
START_TIME = datetime(2025, 1, 6)
COLUMN_TYPES = {"amount": pa.int32(), "slot": pa.int32(), "depth": pa.int32()}


class EdgeCaseShop:
    """Seeded test data generator. Each method named after a table returns that table's rows."""

    def __init__(self, seed: int):
        self.chance = random.Random(seed)
        self.lines = [
            line for basket_id in range(700) for line in self.basket(basket_id)
        ]

    def mostly(self, default, *edge_cases):
        return self.chance.choice(edge_cases) if self.chance.random() < 0.1 else default

    def item(self):
        return "7" if self.chance.random() < 0.3 else self.chance.choice(ITEMS)

    def after(self, item):
        """Sample the next item, usually one of three successors in the same category."""
        next_index = ITEMS.index(item) + NUM_CATEGORIES * self.chance.choice(
            [1, 1, 1, 2, 2, 3]
        )
        return self.mostly(ITEMS[next_index % len(ITEMS)], item, self.item())

    def number(self, *edge_cases):
        default = self.chance.randrange(-4, 20) / 4
        return self.mostly(default, NAN, INFINITY, -INFINITY, -0.0, 1e-300, *edge_cases)

    def moment(self):
        return START_TIME + timedelta(
            days=self.chance.randrange(84), hours=self.chance.randrange(3)
        )

    def with_copies(self, rows):
        rows = rows + self.chance.choices(rows, k=20) + [rows[0]] * (len(rows) // 2)
        self.chance.shuffle(rows)
        return rows

    def basket(self, basket_id):
        transaction_id = self.mostly(
            f"t{basket_id}" if basket_id % 3 else "guest", None, ""
        )
        item = self.chance.choice(ITEMS)
        ts = self.moment()
        for position in range(self.chance.randrange(1, 9)):
            yield {
                "transactid": transaction_id,
                "itemid": self.mostly(item, item, None, "__bag"),
                "transtype": self.mostly("-1", "1", "-01", " -1", None),
                "seq": self.mostly(
                    10 * basket_id + position, 10 * basket_id, -(2**63), 2**63 - 1
                ),
                "ts": self.mostly(ts, None, ts + timedelta(microseconds=1)),
                "channel": self.mostly("web", "Web", "", "a/b=c", None),
                "remark": self.mostly(None, "", "two\nlines"),
                "delivered_on": ts.date() + timedelta(days=self.mostly(0, 1, 40)),
            }
            item = self.after(item)
            ts = ts + timedelta(minutes=self.mostly(10, 0, 30, 31))

    def translog(self):
        return self.with_copies(self.lines)

    def log_lines(self):
        base_columns = ["transactID", "itemID", "transType", "time"]
        files = [
            ("import", "1.csv", base_columns),
            ("import", "2 [new] 100%.csv", ["time", *base_columns[:3], "itemID"]),
            ("import", "3.CSV", [*base_columns, "channel", "till"]),
            ("import", "4.csv", base_columns[:2]),
            ("import", "5.txt", base_columns),
            ("import/run=2", "6.csv", base_columns),
            ("legacy", "7.dat", base_columns),
        ]
        for folder, file_name, header in files:
            separator = "," if folder == "legacy" else "|"
            file_lines = [] if folder == "legacy" else [separator.join(header)]
            for row in self.chance.sample(self.lines, 150):
                raw_ts = self.mostly(
                    str(self.moment()), "2025-02-30 10:00:00", "2025-01-06", "n/a"
                )
                fields = dict(zip(base_columns, [*list(row.values())[:3], raw_ts]))
                record = separator.join(
                    self.field(fields.get(column), '\\"') for column in header
                )
                file_lines.append(
                    self.mostly(record, "", "  ", "short", separator.join(header))
                )
            for line_no, line in enumerate(file_lines, start=1):
                yield {
                    "folder": folder,
                    "file_name": file_name,
                    "line_no": line_no,
                    "line": line,
                }

    def field(self, text, escaped_quote):
        quoted = '"' + (text or "").replace('"', escaped_quote) + '"'
        return (
            quoted if set(text or "") & set(',|"') else self.mostly(text or "", quoted)
        )

    def model_lines(self):
        headers = (
            ["premise", "conclusion", "value"],
            ["value", "note", "conclusion", "premise"],
        )
        for file_index, header in enumerate(headers):
            file_lines = [",".join(header)]
            for action in self.model_actions()[:300]:
                raw_value = self.mostly(
                    str(action["value"]), " 1E-3 ", "0,75", "Infinity", "1d", ""
                )
                fields = action | {"value": raw_value}
                record = ",".join(
                    self.field(fields.get(column), '""') for column in header
                )
                file_lines.append(self.mostly(record, record, "", " ", "short"))
            for line_no, line in enumerate(file_lines, start=1):
                yield {
                    "file_name": f"{file_index}.csv",
                    "line_no": line_no,
                    "line": line,
                }

    def model_actions(self):
        rows = [
            {
                "premise": item,
                "conclusion": self.after(self.item()),
                "value": self.number(),
            }
            for item in (self.item() for _ in range(400))
        ]
        return self.with_copies(rows)

    def past_counts(self):
        rows = [
            {
                "antecedent": item,
                "consequent": self.mostly(self.after(item), "#END#", "dead end", None),
                "frequency": self.mostly(self.chance.randrange(1, 5), 0, -2, 2**40),
                "month_start": date(
                    self.mostly(2024, 2023, 2025), self.chance.randrange(1, 13), 1
                ),
            }
            for item in (self.item() for _ in range(1500))
        ]
        return self.with_copies(
            rows + [rows[0] | {"antecedent": "voided", "frequency": 0}]
        )

    def item_rewards(self):
        return [{"state": item, "reward": self.number(None)} for item in ITEMS[:-12]]

    def reward_changes(self):
        rows = [
            {
                "change_id": change_id,
                "state": self.mostly(self.item(), None),
                "reward": self.number(None, None, None),
                "changed_at": self.moment(),
            }
            for change_id in range(300)
        ]
        return self.with_copies(rows)

    def assortment(self):
        for i, item in enumerate([*ITEMS[:-NUM_CATEGORIES], "never sold"]):
            yield {
                "itemid": item,
                "category": self.mostly(f"aisle {i % NUM_CATEGORIES}", None),
                "title": self.mostly(f' "{item}",\r\n\\', "", None),
                "on_offer": self.mostly(True, False, None),
                "listed_on": self.mostly(date(2024, 2, 29), date(1, 1, 1), None),
            }

    def slate_requests(self):
        rows = [
            {
                "request_id": request_id,
                "state": self.mostly(self.item(), "never sold", "stranger", None),
                "amount": self.mostly(
                    self.chance.randrange(1, 9), 0, -1, 2**31 - 1, None
                ),
                "used_states": self.mostly(
                    [self.item(), self.item()], [], [None], ITEMS, None
                ),
                "transactid": None,
                "asked_at": self.mostly(self.moment(), None),
            }
            for request_id in range(600)
        ]
        return self.with_copies(rows)

    def served_offers(self):
        rows = []
        for i, line in enumerate(self.lines):
            state = line["itemid"] if line["itemid"] in ITEMS else "7"
            is_relevant = self.chance.random() < 0.5
            offer = {
                "request_id": i // 3,
                "slot": 1 + i % 3,
                "state": state,
                "item": self.after(state) if is_relevant else self.item(),
                "explored": self.mostly(False, True),
                "propensity": self.mostly(0.9, 1.0, 0.001, 0.0, 1.5, NAN, None),
                "transactid": line["transactid"],
                "shown_at": line["ts"] or START_TIME,
                "tapped": self.mostly(
                    self.chance.random() < (0.5 if is_relevant else 0.05), None
                ),
            }
            rows.append(offer)
        return self.with_copies(rows)

    def candidate_moves(self):
        for candidate_id in range(200):
            yield {
                "candidate_id": candidate_id,
                "state": self.mostly(self.item(), "stranger", None),
                "probability": self.number(None),
                "depth": self.mostly(candidate_id % 11, -1, 2**31 - 1, None),
            }

    def lineitem(self):
        for i in range(400):
            yield {
                "l_orderkey": i % 3 and i // 9,
                "l_partkey": self.mostly(self.chance.randrange(20), None),
                "l_linenumber": self.mostly(i % 7, None),
                "l_returnflag": self.mostly("N", "R", "r", None),
            }

    def part(self):
        return [
            {"p_partkey": key, "p_retailprice": self.number(None)} for key in range(18)
        ]


TABLES = (
    *(
        "translog",
        "log_lines",
        "model_lines",
        "model_actions",
        "past_counts",
        "item_rewards",
    ),
    *(
        "reward_changes",
        "assortment",
        "slate_requests",
        "served_offers",
        "candidate_moves",
    ),
    *("lineitem", "part"),
)


def write_edge_case_shop(output_dir: Path, seed: int = 0) -> str:
    """Write all tables as Parquet files and return the output directory."""
    shop = EdgeCaseShop(seed)
    for table_name in TABLES:
        table = pa.Table.from_pylist(list(getattr(shop, table_name)()))
        types = {
            field.name: COLUMN_TYPES.get(field.name, field.type)
            for field in table.schema
        }
        pq.write_table(
            table.cast(pa.schema(types)), output_dir / f"{table_name}.parquet"
        )
    return str(output_dir)

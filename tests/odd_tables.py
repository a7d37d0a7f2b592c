"""Generate small random tables with a high proportion of edge cases.

Values are sampled from small pools, so ties, duplicates and collisions are frequent. All names are
fictitious, and the malformed dates, amounts and bytes are intentional.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

import pyarrow.parquet as pq

from refillbook.sources.tables import OUTBOUND_FIELDS
from tests.helpers import make_arrow_table

NAMES = ["架空　太郎", "架空 太郎", "ｶｸｳ ﾊﾅ", "カクウ　ハナ", "O'Test", "架", "架空"]
HOSPITALS = ["空医院", "医院", "架空台クリニック", '霧楡会,"南"分院']
CODES = ["7", "10", "11", "12", "610000001", "610000002", "610000003"]
MEDICINES = ["テスト錠５ｍｇ", "テスト散", "ためし−Ｒ―錠", "軟"]
AMOUNTS = ["1", "1", "2", "2", "0.125", "28", "2.675", "60", "0", "-1.5", "-0.004"]
BAD_AMOUNTS = [
    "",
    "1..5",
    "1e3",
    " 1",
    ".5",
    "1.",
    "１",
    "1234567890",
    "0.123456",
    "+1",
]
DAYS = [
    date(2019, 4, 20) + timedelta(days)
    for days in (0, 1, 7, 8, 14, 28, 43, 58, 164, 165)
]
BAD_DATES = [
    "2019/02/30",
    "19/4/20",
    "2019/04/20 ",
    "2019/4/20\n",
    "1899/12/31",
    "",
    "未定",
]
BAD_ERA_DATES = ["", "4310230", "1310420", "431042", "43104200", "４310420", "4311301"]


class TableGenerator:
    """Generates random rows for every table from a single seed."""

    def __init__(self, seed):
        self.random = random.Random(seed)

    def pick(self, common_values, edge_cases=(None,), odds=0.1):
        return self.random.choice(
            edge_cases if self.random.random() < odds else common_values
        )

    def moment(self):
        return datetime(2019, 5, 20) + timedelta(hours=12 * self.random.randrange(100))

    def era_date(self):
        day = self.random.choice(DAYS)
        return self.pick(
            [f"431{day:%m%d}", f"501{day:%m%d}"], [*BAD_ERA_DATES, "2010101"]
        )

    def text_date(self, separator="/", odds=0.1):
        day = self.random.choice(DAYS)
        date_strings = [f"{day:%Y/%m/%d}"] * 3 + [f"{day.year}/{day.month}/{day.day}"]
        text = self.pick(date_strings, [*BAD_DATES, None, None, None], odds)
        return text and text.replace("/", separator)

    def line(self, *fields):
        def format_csv_field(field):
            if set(field) & set(',"') or self.random.random() < 0.03:
                return '"' + field.replace('"', '""') + '"'
            return field

        output_fields = fields[
            : self.pick([len(fields)], range(1, len(fields) + 1), 0.04)
        ]
        return ",".join(format_csv_field(field or "") for field in output_fields)

    def claim_line(self):
        pick = self.pick
        record_type = self.random.choices(
            ["RE", "HO", "SH", "CZ", "IY", "?"], [3, 2, 4, 7, 8, 2]
        )[0]
        if record_type == "RE":
            person = (
                pick(NAMES),
                pick(["1"]),
                pick(["3500101"], [None, "3640107", "4010108"], 0.3),
            )
            hospital = pick(["1", "10", "9"]), pick(HOSPITALS)
            claim = pick(["1", "2"]), "", pick(["50105"])
            return self.line(record_type, *claim, *person, *[""] * 4, *hospital)
        if record_type == "HO":
            return self.line(
                record_type, "", "", pick([str(number) for number in range(150)])
            )
        if record_type == "SH":
            return self.line(
                record_type, "01", pick(["1", "1", "3", "5"], [None, "01"])
            )
        if record_type == "CZ":
            days = pick(
                ["1", "7", "7", "14", "028", "0"], [None, "-7", "1000", "１４", "999"]
            )
            padding = (
                [*[""] * 75, pick(["2", "02", "A", "a", "ｱ", "𠀋"])]
                if pick([0], [1])
                else []
            )
            return self.line(
                record_type, "1", self.era_date(), self.era_date(), "1", days, *padding
            )
        if record_type == "IY":
            return self.line(
                record_type,
                "1",
                pick(CODES, [None, "07", "99"]),
                pick(AMOUNTS, BAD_AMOUNTS),
            )
        return pick(
            ["YK,1", "GO,1", "GO,02", "GO,x", "iy,1,7,1", "CO,memo", ",RE", "", "REX"]
        )

    def claim_lines(self):
        files = [
            [self.claim_line() for _ in range(n)] for n in (900, 300, 200, 60, 9, 1)
        ]
        complete_file = ["YK,1", "RE,1", None, "SH,1,1", "GO,1"]
        files += [
            files[3],
            complete_file,
            complete_file,
            complete_file[::-1],
            [text or "" for text in complete_file],
        ]
        rows = []
        for file_id, lines in enumerate(files, 1):
            line_no, received_at = -100 if file_id == 2 else 0, self.moment()
            for text in lines:
                line_no += self.pick(
                    [1], [2, 70, 10**10], 0.02 if len(lines) > 9 else 0
                )
                source_fields = self.pick([1], [2]), self.pick(
                    ["tokyo", "national"], odds=0
                )
                line_received_at = self.pick([received_at], [self.moment()])
                rows.append((file_id, line_no, *source_fields, line_received_at, text))
        self.random.shuffle(rows)
        for hours in (119, 120, 121, 2000):
            first_received_at = datetime(2019, 5, 20, 23, 59, 59, 999_999)
            rows.append((98, 2 * hours, hours, "national", first_received_at, "CO"))
            rows.append(
                (
                    97,
                    hours,
                    hours,
                    "tokyo",
                    first_received_at + timedelta(hours=hours),
                    "CO",
                )
            )
        repeat_patient_lines = [
            "RE,1,,,常連",
            "SH,1,1",
            "CZ,1,,5010903,1,28",
            "CZ,1,,5011001,1,28",
        ]
        return rows + [
            (99, n, 1, "tokyo", received_at, text)
            for n, text in enumerate(repeat_patient_lines)
        ]

    def claim_uploads(self):
        def make_encoded_line():
            encoded = (self.claim_line() or "").encode("shift_jisx0213")
            last_delimiter = self.pick(
                [b","], [b"\xff,", b"\x81,", b"\xa0\x80,", b"\x82\xfa,"]
            )
            line = (
                encoded
                if b'"' in encoded
                else last_delimiter.join(encoded.rsplit(b",", 1))
            )
            return line + self.random.choice([b"\n", b"\r\n"])

        contents = [b"".join(make_encoded_line() for _ in range(70)) for _ in range(8)]
        contents += [
            contents[0],
            contents[1] + b"\x1a",
            contents[2].rstrip(),
            b"",
            b"\x1a",
        ]
        contents += [b"\n\r\nA\rB\r", b"\x1a\x1a", b"A\n\xff"]
        valid_paths = ["tokyo/CLAIMS.CYO", "national/CLAIMS.CYO"]
        invalid_paths = ["draft/CLAIMS.CYO", "tokyo/CLAIMS.CYO.bak", "Tokyo/CLAIMS.CYO"]
        uploads = [
            (
                3 * index,
                "inbox/1/" + self.pick(valid_paths, invalid_paths, 0.15),
                content,
            )
            for index, content in enumerate(contents)
        ]
        complete_file = b'GO,7\n"RE",1\nSH,1,1\nCZ,1,,4310420,1,7\nIY,1,7,1\nGO,01'
        uploads += [
            (300 + n, f"inbox/2/{valid_paths[n % 2]}", complete_file) for n in range(3)
        ]
        versions = [
            contents[0],
            contents[0] * 2,
            contents[0] + contents[1],
            complete_file,
            complete_file,
            b"",
        ]
        for number in range(24):
            pharmacy = self.pick(["7", "07"], ["", "7/8"])
            path = f"inbox/{pharmacy}/{number}/{self.pick(valid_paths, invalid_paths)}"
            uploads.append((2 + 9 * number, path, self.random.choice(versions)))
        return uploads

    def drug_master(self):
        names = [*MEDICINES, MEDICINES[0], None]
        yj_codes = ["1111111F1", "1111111F2", "2222222F1", "333", None, "2222222F2"]
        prices = [
            Decimal("10.10"),
            Decimal("0.05"),
            None,
            Decimal("7.77"),
            Decimal("1.00"),
            None,
        ]
        return list(zip(CODES, names, yj_codes, "錠" * 6, prices))

    def master_lines(self):
        codes = CODES + [str(number) for number in range(20, 45)]
        rows = []
        for month, count in ((3, 4), (4, 40), (5, 30), (6, 3)):
            for line_no in range(count):
                fields = dict.fromkeys(range(35), "0") | {
                    0: self.pick(["3", "5", "9", "9", "9"], [None, "1"]),
                    2: self.pick(codes, [None, "007"]),
                    4: self.pick(MEDICINES),
                    11: self.pick(AMOUNTS, BAD_AMOUNTS),
                    22: self.pick(codes),
                    31: self.pick(["4444444F1"]),
                }
                text = self.pick([self.line(*fields.values())])
                rows.append((date(2019, month, 1), line_no, text))
        return rows

    def holidays(self):
        closed_dates = [
            date(2019, 4, 27) + timedelta(days) for days in (0, 2, 3, 4, 5, 6, 7, 8, 9)
        ]
        return [
            (day,) for day in (*closed_dates, closed_dates[0], None, date(2019, 12, 31))
        ]

    def list_fields(self, separator="/", odds=0.05):
        pick = self.pick
        return (
            pick(NAMES, odds=0.05),
            pick([None, "◎", ""]),
            pick(HOSPITALS, [None, ""], 0.05),
            pick(MEDICINES, [None, "ﾃｽﾄ錠5mg", "テスト", "", "まったく別の薬"]),
            self.text_date(separator, odds),
            pick(AMOUNTS, [None, *BAD_AMOUNTS], odds),
            pick(
                [None, " a,b ", 'say "x"', "two\nlines", "cr\r\nlf", "#1"],
                ["😀", "髙"],
                0.05,
            ),
            self.text_date(separator, odds),
            pick([None, "10錠"]),
            self.text_date(separator, odds),
        )

    def longterm_list(self):
        rows, sheet = [], []
        for list_id in range(1, 8):
            odds = 0.05 * (list_id % 2)
            retained_rows = self.random.sample(sheet, len(sheet) // 2) if odds else []
            edited_rows = [
                (*row[:4], self.text_date(), *row[5:]) for row in retained_rows[:5]
            ]
            sheet = (
                retained_rows
                + edited_rows
                + [self.list_fields(odds=odds) for _ in range(5 * list_id)]
            )
            export_metadata = list_id // 6, self.moment()
            rows += [
                (list_id, 3 * index, *export_metadata, *row)
                for index, row in enumerate(sheet)
            ]
        shared_fields = ("テスト散", "2019/5/18", "1", None, "2019/6/1", None)
        for row_no, (name, hospital) in enumerate(
            [("架", "空医院"), ("架空", "医院")] * 2
        ):
            rows.append(
                (
                    8,
                    row_no,
                    2,
                    self.moment(),
                    name,
                    None,
                    hospital,
                    *shared_fields,
                    "2019/4/20",
                )
            )
        self.sheet = sheet
        return [
            *rows,
            (9, 1, 3, self.moment(), "架", None, "医院", *shared_fields, None),
        ]

    def legacy_list(self):
        rows = [self.list_fields("-", 0.2) for _ in range(60)]
        for fields in self.random.choices(self.sheet, k=30):
            rows.append([field and field.replace("/", "-") for field in fields])
        return [(2 * index, *fields) for index, fields in enumerate(rows)]

    def schedule_store(self):
        items = {}
        for _ in range(70):
            day = self.pick([f"{day:%Y/%m/%d}" for day in DAYS[:5]], [None, *BAD_DATES])
            names = self.pick(NAMES), self.pick(HOSPITALS), self.pick(MEDICINES)
            amount = self.pick(
                list(map(Decimal, ["1.00", "7.00", "100.00", "-1.50", "0.00"]))
            )
            key = self.pick(
                ["".join(map(str, (day, *names, amount)))], ["old", "ｱ", "𠀋"]
            )
            for _ in range(self.random.randint(1, 3)):
                next_date = self.text_date() or "?"
                items[key, next_date] = (
                    key,
                    next_date,
                    *names,
                    amount,
                    self.text_date(),
                    day,
                )
        self.items = list(items.values())
        return self.items

    def store_requests(self):
        request_types = ["full_key", "key_only", "person_day", "day", "four_way"]
        rows = []
        for request_id in range(150):
            key, next_date, *names, _, _, day = self.random.choice(self.items)
            lookup_values = key, next_date, day, *names
            values = [self.pick([value], [None, "x"], 0.05) for value in lookup_values]
            rows.append((request_id, self.pick(request_types, ["other"]), *values))
        return rows

    def tagged(self, depth=3):
        """Generate a random dump value whose type tag is often missing or mismatched."""
        values = [
            "x",
            self.pick(AMOUNTS, ["007", *BAD_AMOUNTS], 0.5),
            3,
            0.1234567,
            True,
            None,
        ]
        common_values = [
            {"S": values[0]},
            {"N": values[1]},
            {"BOOL": True},
            *values[:4],
        ]
        if depth:
            children = [self.tagged(depth - 1) for _ in range(self.random.randrange(3))]
            values += [children, dict(zip("SM", children))]
            common_values += [{"L": values[-2]}, {"M": values[-1]}]
        tag = self.random.choice("S N BOOL NULL M L s".split())
        return self.pick(common_values, [{tag: self.random.choice(values)}], 0.3)

    def dump_lines(self):
        rows = []
        for line_no in range(0, 160, 2):
            key, next_date, name, *_ = self.random.choice(self.items[:12])
            attributes = {
                "tableKey": {"S": self.pick([key, "lost"], [None, 5])},
                "nextDate": {"S": next_date},
                "name": {"S": name},
                "Name": {"M": {"note": {"S": 'a "b"\\'}, "empty": {}}},
                "total_amount": {self.pick("N", "S"): self.pick(AMOUNTS, BAD_AMOUNTS)},
            }
            item = dict(
                self.random.sample(list(attributes.items()), self.pick([5], [0, 3]))
            )
            if line_no % 6 == 0:
                item["contact"] = {"M": {"note": self.tagged(), "calls": self.tagged()}}
            elif line_no % 6 == 2:
                item["Name"] = self.random.choice(
                    [{"NULL": ""}, {"B": "AA"}, {"BOOL": "true"}]
                )
            text = repr(item).replace("None", "null").replace("True", "true")
            malformed_lines = [
                None,
                "",
                "  ",
                text[:-1],
                text + " x",
                text + text,
                f"[{text}]",
                "7",
            ]
            rows.append((line_no, self.pick([text], malformed_lines, 0.25)))
        return rows

    def outbound_rows(self):
        rows = []
        for pharmacy_id, name in (
            (1, "出庫1"),
            (1, "出庫2"),
            (1, "在庫3"),
            (2, "出庫1"),
            (3, "在庫1"),
        ):
            for row_no in range(120):
                fields = dict.fromkeys(OUTBOUND_FIELDS) | {
                    "c00": self.pick(["1", "-20"]),
                    "cz_date": self.text_date(odds=0.1 * (pharmacy_id == 1)),
                    "c02": self.pick(["true", "FALSE"]),
                    "c03": self.pick(["2019/4/1", "2019-04-02"]),
                    "standard": self.pick(["10錠", "100錠"]),
                    "c05": self.pick(["1", "1" * 19], odds=0),
                    "total_amount": self.pick(
                        AMOUNTS, BAD_AMOUNTS, 0.1 * (pharmacy_id == 1)
                    ),
                    "c09": self.pick(["L1", "L2", " L2"]),
                    "medicine": self.pick(MEDICINES),
                    "yj_code": self.pick(["1111111F1"]),
                }
                rows.append((pharmacy_id, f"{name}.csv", row_no, *fields.values()))
        return rows

    def scan_items(self):
        def make_attribute():
            return self.pick([{"s": self.pick([" a ", 'x,"y"\n', ""])}])

        return [
            (
                item_no,
                self.pick(
                    [
                        {
                            name: make_attribute()
                            for name in ("mark", "hospital", "total_amount")
                        }
                    ]
                ),
            )
            for item_no in range(30)
        ]


_TYPED_ATTRIBUTES = (
    "table_key next_date person_name hospital medicine total_amount expiry cz_date mark"
)
_SCAN_SCHEMA = "item_no long, item struct<{}>".format(
    ", ".join(
        f"{name}: struct<{'n: string, ' * (name == 'total_amount')}s: string>"
        for name in _TYPED_ATTRIBUTES.split()
    )
)
_TABLES = (
    "claim_lines claim_uploads drug_master master_lines holidays longterm_list legacy_list "
    "schedule_store store_requests dump_lines outbound_rows scan_items"
)


def write(folder, seed):
    """Generate all input tables and write them to `folder` as Parquet files."""
    generator = TableGenerator(seed)
    for name in _TABLES.split():
        table = make_arrow_table(
            getattr(generator, name)(), _SCAN_SCHEMA if name == "scan_items" else name
        )
        pq.write_table(table, folder / f"{name}.parquet")

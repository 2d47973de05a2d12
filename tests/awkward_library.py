"""A small edge-case library dataset. All names, card numbers, log lines and texts are synthetic.

Values are low-cardinality, so ties are common. Keys are skewed: a single user, book, article, room or scholar accounts
for about a third of a table's rows. Timestamps fall on, just before and just after the boundaries the jobs use.
"""

from datetime import datetime, timedelta
from random import Random

USERS = [2**40 + 3 * n for n in range(45)] + [-7, 0]
BOOKS = [2**41 + n for n in range(60)] + [-1, -14]
ARTICLES = [2**42 + n for n in range(30)]
SCHOLARS = [2**43 + n for n in range(50)]
UNKNOWN_ID = 999

DAYS = [
    "2024-02-29",
    "2024-08-01",
    "2024-11-03",
    "2025-01-31",
    "2025-03-03",
    "2025-03-04",
    "2025-03-09",
    "2025-04-07",
]
DAYS += ["2025-05-03", "2025-05-05", "2025-05-19", "2025-05-26", "2025-06-02"]
OFFSET_SECONDS = [
    -3600,
    -1e-6,
    0,
    0,
    1e-6,
    30,
    60,
    60.5,
    1800,
    9000,
    5 * 3600,
    9 * 3600,
    12 * 3600,
    16 * 3600,
    20 * 3600,
]
WORDS = [
    "alpha",
    "Beta",
    "GAMMA",
    "délta",
    "Ñandú",
    "x",
    "图书馆",
    "书",
    "数据分析",
    "𠀀𠀁𠀂",
    "ab图书cd",
    "it's",
    "a1bc",
    "zeta",
]
TEXTS = [
    None,
    "",
    "  ",
    ' outer, "quoted" \\ spaces ',
    "two\nlines\r\nand\rmore",
    '\\"',
    '""',
    "null",
    "# 42",
    "\ttab",
]
REQUEST_TARGETS = [
    "/article/{}",
    "/article/{}?x=1",
    "/read?id={}",
    "/read?a=1&id={}&id=5",
    "/read?id&id={}",
    "/read?id=x&id={}",
]
REQUEST_TARGETS += [
    "/article/{}/cover.png",
    "/Article/{}",
    "/read?ID={}",
    "/read?xid={}",
    "/read?a=?id={}",
    "/article/000{}",
]
REQUEST_TARGETS += [
    "/article/{}0000000",
    "/reader?id={}",
    "/read?id={}?",
    "/article/{}\n",
    "/article/٣",
    "/read?idx=1&id={}",
]
TIMESTAMPS = ["2025-03-09T02:30:00"] * 6 + [
    "2025-03-10T23:59:59",
    "2025-02-30T10:00:00",
    "2025-03-04T24:00:00",
    "2025-3-4T1:2:3",
]


class ValueGenerator(Random):
    """Generates random column values for the test tables."""

    def skewed(self, values: list):
        return values[0] if self.random() < 1 / 3 else self.choice(values)

    def or_null(self, value):
        return None if self.random() < 0.04 else value

    def pointer(self, ids: list[int]) -> int | None:
        return self.or_null(self.skewed([*ids, UNKNOWN_ID]))

    def label(self, *values: str) -> str | None:
        value = self.skewed(list(values))
        return self.choice([value] * 20 + [value.upper(), f" {value} ", "", "  ", None])

    def moment(self) -> datetime:
        return datetime.fromisoformat(self.choice(DAYS)) + timedelta(
            seconds=self.choice(OFFSET_SECONDS)
        )

    def after(self, ts: datetime, *hours: float) -> datetime:
        return ts + timedelta(hours=self.choice(hours))

    def text(self, max_words: int) -> str | None:
        return (
            self.choice(TEXTS)
            if self.random() < 0.25
            else " ".join(self.choices(WORDS, k=self.randint(1, max_words)))
        )

    def resent(self, rows: list[dict]) -> list[dict]:
        return self.sample(
            rows + rows[::9] + rows[:1] * 30, len(rows) + len(rows[::9]) + 30
        )


def make_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate the dataset's rows, keyed by table name."""
    rng = ValueGenerator(seed)
    loans = [_make_loan(rng, loan_id) for loan_id in range(700)]
    return {
        "patrons": [_make_patron(rng, user_id) for user_id in [*USERS, 5, 6]],
        "entry_records": rng.resent(
            [_make_gate_record(rng, record_id) for record_id in range(900)]
        ),
        "seat_records": rng.resent(
            [_make_seat_record(rng, record_id) for record_id in range(500)]
        ),
        "rooms": [
            {"room": room, "opens_hour": opens_hour, "closes_hour": closes_hour}
            for room, opens_hour, closes_hour in [
                ("hall", 8, 22),
                ("night", 0, 24),
                ("unused", 9, 17),
                ("shut", 20, 6),
                ("Annex", 1, 30),
            ]
        ],
        "books": [_make_book(rng, book_id) for book_id in [*BOOKS, 3, 4]],
        "loans": loans,
        "loan_changes": rng.resent(
            [_make_loan_change(rng, change_id, loans) for change_id in range(150)]
        ),
        "articles": [_make_article(rng, article_id) for article_id in [*ARTICLES, 8]],
        "access_log": rng.resent(
            [_make_access_record(rng, record_id) for record_id in range(600)]
        ),
        "server_lines": rng.resent(
            [_make_server_line(rng, line_id) for line_id in range(400)]
        ),
        "scholars": [
            {
                "scholar_id": scholar_id,
                "dept": rng.label("law", "art", "maths"),
                "inst": rng.label("north", "south"),
            }
            for scholar_id in [*SCHOLARS, 1]
        ],
        "authorships": rng.resent(
            [
                row
                for paper_index in range(70)
                for row in _make_authorships(rng, paper_index)
            ]
        ),
    }


def _make_patron(rng: ValueGenerator, user_id: int) -> dict:
    return {
        "user_id": user_id,
        "card_no": f"card-{user_id}",
        "full_name": "Made Up",
        "gender": rng.label("f", "m"),
        "college": rng.label("arts", "science"),
        "identity": rng.label("graduate", "staff"),
        "birth_year": rng.choice([None, 1900, 1999, 2000, 2000, 2001]),
        "enrol_year": rng.choice([None, 2020, 2021]),
    }


def _make_log_fields(rng: ValueGenerator, record_id: int, event_time: datetime) -> dict:
    logged_at = rng.after(event_time, 0, 0, 0, 24, 25, -48, 24 * 100)
    return {
        "record_id": record_id,
        "user_id": rng.pointer(USERS),
        "logged_at": logged_at,
    }


def _make_gate_record(rng: ValueGenerator, record_id: int) -> dict:
    ts = rng.moment()
    direction = rng.label("in", "out", "out", "in", "out", "err")
    gate = rng.label("main", "east", "Ärkade")
    return {
        **_make_log_fields(rng, record_id, ts),
        "ts": rng.or_null(ts),
        "gate": gate,
        "direction": direction,
    }


def _make_seat_record(rng: ValueGenerator, record_id: int) -> dict:
    sit_at = rng.moment()
    return {
        **_make_log_fields(rng, record_id, sit_at),
        "room": rng.label("hall", "night", "shut", "annex", "attic"),
        "seat_id": rng.or_null(rng.randrange(5)),
        "sit_at": rng.or_null(sit_at),
        "leave_at": rng.or_null(
            rng.after(sit_at, -1, 0, 0.001, 0.25, 0.25, 0.5, 0.5, 1, 2, 2, 4, 30, 200)
        ),
    }


def _make_book(rng: ValueGenerator, book_id: int) -> dict:
    return {
        "book_id": book_id,
        "title": rng.choice([rng.text(3), *TEXTS]),
        "doc_type": rng.label("history", "law", "art", "unknown"),
        "language": rng.label("en", "zh"),
        "subject": rng.label("law", "basics"),
        "content": rng.text(20),
        "copies": rng.choice([None, 0, -1, 1, 2, 30]),
        "course_codes": rng.choice(
            [None, [], ["c-1", " C-1"], ["C-2", None, " "], ["C-3", "C-4", "c-1"]]
        ),
    }


def _make_loan(rng: ValueGenerator, loan_id: int) -> dict:
    borrowed_at = rng.after(rng.moment(), 0, 0, 0, -24 * 365, -24 * 365 * 16)
    return {
        "loan_id": loan_id,
        "user_id": rng.pointer(USERS),
        "book_id": rng.skewed([*BOOKS, UNKNOWN_ID]),
        "borrowed_at": borrowed_at,
        "due_at": rng.or_null(rng.after(borrowed_at, 720)),
        "returned_at": rng.choice(
            [None, *[rng.after(borrowed_at, -1, 0, 24, 720, 720)] * 6]
        ),
        "renewals": rng.choice([None, -1, 0, 0, 0, 1, 2]),
        "updated_at": datetime(2025, 6, 1),
    }


def _make_loan_change(rng: ValueGenerator, change_id: int, loans: list[dict]) -> dict:
    return {
        **_make_loan(rng, rng.skewed(list(range(len(loans) - 25, len(loans) + 15)))),
        "change_id": change_id,
        "op": rng.choice(["upsert", "upsert", "delete", "Upsert", "merge"]),
        "changed_at": rng.after(datetime(2025, 6, 1), -1, 0, 1, 30, 200),
    }


def _make_article(rng: ValueGenerator, article_id: int) -> dict:
    content_words = Random(rng.randrange(2)).choices(WORDS, k=60)
    for _ in range(rng.randrange(4)):
        content_words[rng.randrange(len(content_words))] = rng.choice(WORDS)
    return {
        "article_id": article_id,
        "column_name": rng.label("news", "notices", "events", "guides"),
        "title": rng.text(4),
        "content": rng.choice([" ".join(content_words), rng.text(8)]),
        "published_at": rng.choice([None, rng.moment()]),
    }


def _make_access_record(rng: ValueGenerator, record_id: int) -> dict:
    ts = rng.moment()
    action = rng.label("view", "click", "ping")
    return {
        **_make_log_fields(rng, record_id, ts),
        "ts": rng.or_null(ts),
        "article_id": rng.pointer(ARTICLES),
        "action": action,
    }


def _make_server_line(rng: ValueGenerator, line_id: int) -> dict:
    user = rng.choice(["-", str(USERS[0]), str(USERS[1]), "+5", "1" * 19, ""])
    target = rng.choice(REQUEST_TARGETS).format(rng.choice([*ARTICLES, UNKNOWN_ID]))
    method = rng.choice(["GET"] * 8 + ["get", "POST"])
    status = rng.choice(["200"] * 6 + ["304", "404", " 200"])
    line = f"{rng.choice(TIMESTAMPS)} 192.0.2.7 {user} {method} {target} {status}"
    return {
        "line_id": line_id,
        "line": rng.choice(
            [line, *[f"{line} Made Up/1.0"] * 9, line[:30], "# note", "", None]
        ),
    }


def _make_authorships(rng: ValueGenerator, paper_index: int) -> list[dict]:
    year = rng.randint(2017, 2025)
    author_pool = rng.choice([SCHOLARS[:35], SCHOLARS[:35], SCHOLARS[35:]])
    return [
        {
            "paper_id": f"{'Pp'[paper_index % 2]}{paper_index // 2}",
            "scholar_id": (
                rng.pointer(author_pool)
                if paper_index % 3 == 0
                else rng.choice(author_pool)
            ),
            "field": rng.label("logic", "optics", "ethics"),
            "pub_year": rng.or_null(year),
        }
        for _ in range(rng.choice([1, 2, 2, 3, 3, 6]))
    ]

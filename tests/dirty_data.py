"""Generate a small synthetic test dataset with many malformed and edge-case values."""

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from tallyhouse import catalog
from tests.support import InputFolder, make_activity, make_entry, make_user

USERNAMES = [
    "ann",
    "bob",
    "cy",
    "Dée",
    "e f",
    "zoë",
    "😀",
    "ｚ",
    "desk",
    "desk",
    "desk",
]
DIRTY_USERNAMES = ["ANN", "bob ", " ", "", None, "guest"]
DIRTY_DATES = [
    "4/7/2024",
    "2024-07-04",
    "31/2/24",
    "29/2/25",
    " 4/7/24",
    "4/7/42",
    "",
    None,
]
PRE_LOG_DATES = ["04/07/24", "29/2/24", "1/1/23"]
DIRTY_TIMESTAMPS = [
    *(
        "3:05 pm - 4/10/24",
        "03:05 PM - 04/10/24",
        "3:05\u202fPM - 4/10/24",
        "3:05 - 4/10/24",
        "13:05 PM - 4/10/24",
    ),
    *(
        "0:05 AM - 4/10/24",
        "3:60 PM - 4/10/24",
        "3:05 PM - 4/10/24\n",
        "4/10/24",
        "",
        None,
    ),
]
# The first two dates are DST transitions (a skipped and a repeated hour) in the test session's time zone.
BOUNDARY_DATES = ["9/3/25", "2/11/25", "30/11/25", "1/12/25", "1/11/25", "31/10/25"]
TIMES = ["12:00 AM", "12:30 AM", "1:01 AM", "1:31 AM", "2:30 AM", "11:59 AM"]
TIMES += ["12:00 PM", "6:00 PM", "6:10 PM", "11:55 PM"]
PRICES = ["90", "90", "100", "0.05", "33.335", "199.99", "500", "12", "13", "14.5"]
DIRTY_PRICES = [
    "",
    None,
    "-40",
    "-0.015",
    " 7 ",
    "1,250",
    "80+40",
    "1e2",
    ".5",
    "0",
    "99999",
    "99999.01",
    "100000000",
]
ITEMS = [
    "rice",
    "Rice ",
    "2x rice, Soap & bus",
    "bus AND rice with soap",
    "soap/soap+rice",
    "cream cake\nbus",
    "rent",
]
DIRTY_ITEMS = ["", " ", None, "tv, etc", "rcie", "rice\u00a0, \tsoup", "business lunch"]
DIRTY_ITEMS += ["दूध, 😀😀😀", "gift for bob", "ricé"]
DIRTY_LISTS = [
    "",
    "[]",
    None,
    "ann",
    "[ann,bob]",
    "[bob, bob]",
    "[ann, bob,]",
    "[[ann]]",
    "[",
    "[guest, ANN]",
]
FLAGS = ["", "", "True", None, "true", "False", " yes ", "0", "maybe"]
MALFORMED_BODIES = [
    None,
    "",
    "[]",
    "7",
    '{"username": "ann"',
    '{"username": "ann"} x',
    "{'username': 'ann'}",
    "{}",
]


def write_dirty_tables(
    folder: InputFolder, seed: int = 0, num_expenses: int = 500
) -> None:
    rng = random.Random(seed)

    def pick_value(common_values: list, edge_cases: list):
        return rng.choice(edge_cases if rng.random() < 0.2 else common_values)

    def random_date() -> str:
        day = date(2024, 7, 20) + timedelta(
            days=30 * rng.randrange(17) + rng.choice([0, 0, 0, 1])
        )
        return pick_value([f"{day.day}/{day.month}/{day:%y}"], BOUNDARY_DATES)

    def random_timestamp() -> str:
        return f"{rng.choice(TIMES)} - {random_date()}"

    entries, activities = [], []
    for _ in range(num_expenses):
        day, payer, items = (
            random_date(),
            pick_value(USERNAMES, DIRTY_USERNAMES),
            pick_value(ITEMS, DIRTY_ITEMS),
        )
        created_at = pick_value(
            [f"{rng.choice(TIMES)} - {day}"], [*DIRTY_TIMESTAMPS, random_timestamp()]
        )
        updated_at = pick_value(
            ["", "", random_timestamp()], [*DIRTY_TIMESTAMPS, created_at]
        )
        members = pick_value(
            [f"[{', '.join(rng.sample(USERNAMES, rng.randint(1, 4)))}]"], DIRTY_LISTS
        )
        expense = make_entry(
            payer,
            items,
            pick_value(PRICES, DIRTY_PRICES),
            members,
            pick_value([day], DIRTY_DATES + PRE_LOG_DATES),
        )
        expense.update(
            entry_created_at=created_at,
            updated_at=updated_at,
            owed_all=rng.choice(FLAGS),
        )
        entries += [
            expense | dict(entry_created_by=pick_value([payer], DIRTY_USERNAMES))
            for _ in range(pick_value([1], [2, 3]))
        ]
        log_events = [
            (f"created entry for {items}", created_at),
            (f"updated entry for {items}", updated_at),
        ]
        dirty_texts = [
            f"Created, updated for {items}",
            f"deleted it for {items}",
            f"xx {items}",
            " opened it",
            "",
            None,
        ]
        for text, timestamp in rng.choices(
            [*log_events, ("logged in", random_timestamp())], k=5
        ):
            logged_on = pick_value(
                [day if "/7/24" not in day else "20/8/24"], DIRTY_DATES
            )
            activities.append(
                make_activity(
                    payer,
                    pick_value([text], dirty_texts),
                    logged_on,
                    activity_created_at=timestamp,
                )
            )
    entries += [
        make_entry("cy", "Gym", "30", date=f"3/{month}/25")
        for month in (1, 2, 3, 4, 4, 6)
    ]
    entries += [
        make_entry("solo", "rice", "9000", "[duo]", "5/3/25"),
        make_entry("duo", "rice", "9000", "[solo]", "6/3/25"),
    ]

    signup_times = [
        "1/6/24 9:00 AM",
        "09/03/25 2:30 am",
        "1/1/25 12:00 PM",
        "1/6/24",
        "",
        None,
    ]
    names = [*USERNAMES[:-4], "desk", "ann", "Bob", "", None, None]
    users = [
        make_user(
            name, admin=rng.choice(FLAGS), user_created_at=rng.choice(signup_times)
        )
        for name in names
    ]
    folder.add(catalog.BRONZE_USERS, users + users[:2])
    for half in (slice(0, None, 2), slice(1, None, 2)):
        folder.add(catalog.BRONZE_ENTRIES, entries[half])
        folder.add(catalog.BRONZE_ACTIVITIES, activities[half])
    folder.add(
        catalog.SOURCE_DOCS,
        _generate_documents(rng, users, entries[:80], activities[:400]),
    )
    folder.add(catalog.ENTRY_CHANGES, _generate_changes(rng, entries[:200]))
    folder.add(catalog.DQ_CHECKS, _generate_checks(rng))
    keywords = [
        ("rice", "groceries"),
        ("BUS", "transport"),
        ("cream cake", "food"),
        ("cream", "groceries"),
    ]
    keywords += [("", "food"), ("s.ap", "fruits"), ("soap", "home"), ("soup", "other")]
    rules = [
        dict(rule_id=rule_id, keyword=keyword, category=category)
        for rule_id, (keyword, category) in enumerate(keywords)
    ]
    folder.add(catalog.CATEGORY_RULES, reversed(rules))
    labels = [
        dict(
            item=pick_value(ITEMS, DIRTY_ITEMS),
            category=pick_value(["food", "other"], [None]),
        )
        for _ in range(60)
    ]
    folder.add(
        catalog.ITEM_LABELS,
        (dict(label_id=i - 5, **label) for i, label in enumerate(labels)),
    )


def _generate_documents(
    rng: random.Random, users: list[dict], entries: list[dict], activities: list[dict]
) -> list[dict]:
    def random_version() -> dict:
        price = rng.choice([12, 0, 7.125, "8.5", "x", None, True])
        return dict(items=rng.choice([*ITEMS, "it's", None]), price=price)

    bodies = [("feedback", dict(stars=5)), ("Users", dict(username="ann"))]
    for row in users:
        admin = rng.choice([True, False, None, 0, "0"])
        bodies.append(
            ("users", dict(username=row["username"], password="not-real", admin=admin))
        )
    for row in entries:
        fields = random_version() | dict(
            paid_by=row["paid_by"], date=row["date"], created_at=row["entry_created_at"]
        )
        fields.update(
            owed_by=rng.sample(USERNAMES, rng.randint(0, 3)),
            receipt={"_id": 1, "price": "]}"},
        )
        bodies.append(
            (
                "entries",
                fields
                | dict(
                    previous_versions=[
                        random_version() for _ in range(rng.randint(0, 2))
                    ]
                ),
            )
        )
    for row in activities:
        bodies.append(("activities", row | dict(created_at=row["activity_created_at"])))

    def serialize_with_noise(fields: dict) -> str:
        sampled_fields = [
            field for field in {"_id": "0a", **fields}.items() if rng.random() > 0.05
        ]
        rng.shuffle(sampled_fields)
        return json.dumps(
            dict(sampled_fields),
            ensure_ascii=rng.random() < 0.5,
            indent=rng.choice([None, 1]),
        )

    raw_docs = [
        (collection, serialize_with_noise(fields)) for collection, fields in bodies
    ]
    raw_docs += [
        (collection, body)
        for collection in ("users", "entries", "reminders")
        for body in MALFORMED_BODIES
    ]
    return [
        dict(doc_id=doc_id, collection=collection, body=body)
        for doc_id, (collection, body) in enumerate(raw_docs)
    ]


def _generate_changes(rng: random.Random, entries: list[dict]) -> list[dict]:
    changes = []
    for change_id, expense in enumerate(entries):
        op = rng.choice(["insert", "update", "update", "delete", "DELETE"])
        doc = {name: expense[name] for name in ("date", "items", "paid_by", "price")}
        doc.update(owed_all=rng.choice([True, False, None]))
        doc.update(
            owed_by=rng.choice(
                [
                    None,
                    [],
                    rng.choices(USERNAMES + DIRTY_USERNAMES, k=3),
                    rng.choices(USERNAMES, k=3),
                ]
            )
        )
        changed_at = datetime(2025, 3, 9) + timedelta(minutes=30 * rng.randrange(8))
        change = dict(
            change_id=change_id, entry_id=rng.choice([1, -3, 2**40, *range(40)]), op=op
        )
        change.update(
            changed_at=changed_at,
            received_at=changed_at + timedelta(days=rng.randrange(20)),
        )
        changes += [
            change | dict(doc=None if op == "delete" or rng.random() < 0.05 else doc)
        ] * rng.choice([1, 1, 2])
    return changes


def _generate_checks(rng: random.Random) -> list[dict]:
    entry_columns = ("PRICE", " price ", "DATE", "PAID_BY, date", "CURRENCY", "PRICE,")
    targets = [("SILVER_ENTRIES", column) for column in entry_columns]
    targets += [
        ("SILVER_USERS", "USERNAME"),
        ("SILVER_USERS", "ADMIN,USERNAME"),
        ("SILVER_ACTIVITIES", "ACTIVITY"),
    ]
    targets += [("silver_users", "USERNAME")]
    bounds = [None, Decimal("-1"), Decimal("90"), Decimal("100.50")]
    checks = [
        dict(
            type=check_type,
            target_table=table,
            target_column=column,
            range_check=rng.random() < 0.25,
        )
        for check_type in ("NULL", "UNIQUE", "DUPLICATE", "RANGE", "null")
        for table, column in targets
    ]
    return [
        dict(id=check_id, active=rng.random() < 0.9, target_schema="SILVER", **check)
        | dict(lower_range=rng.choice(bounds), upper_range=rng.choice(bounds))
        for check_id, check in enumerate(checks)
    ]

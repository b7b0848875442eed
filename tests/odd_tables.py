"""Hand-written edge-case rows for every landing table.

All data is synthetic: the addresses, tokens and secrets are not real, and the malformed JSON is
intentional.
"""

import json
from datetime import timedelta
from itertools import cycle, product
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from instep.frames import ddl_to_arrow_schema
from instep.functions.times import utc
from instep.jobs import datasets

SKEWED_ACCOUNT_ID = "004200770019"
INVALID_JSON_OBJECTS = [
    None,
    "",
    " ",
    "null",
    "[]",
    '"n/a"',
    "7",
    '{"a":',
    '{"a":1} x',
    "{'a':1}",
]
EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    "terminated",
    "Terminated",
    " padded ",
    '"',
    '""',
    'say "hi", twice',
    "\\N",
    "c:\\temp\\",
    "a\r\nb\rc\n",
    "\0",
    "pad\0ded\0",
    "#1",
    "İzel ǆ ﬁn ß ᾳ ΟΔΟΣ 🙂 𐐨",
    "\ufeffmark\u2028",
]
TAGS = [
    *INVALID_JSON_OBJECTS,
    "{}",
    ' { "env" : "prod" } ',
    '{"env":"pr od"}',
    '{"env":"\\u0070rod"}',
    '{"env":"ÄSS İ","owner":"a\\"b","deploy.example/last-applied":{"k": [1, 2.50]}}',
    '{"\\u006fwner":null,"env":7,"deploy":{"example/last-applied":1}}',
    '{"owner":1e2}',
    '{"a-b":1,"a_b":1,"a b":1,"🙂":[{"x.y":{"":"{\\"p-q\\":1}"}}]}',
    '{"note":"a\\u0000b\\\\u0000c\\\\\\u0000","no\\u0000te":["\\u0000"],'
    '"big":1234567890123456789012}',
]
BOOT_TIMES = [
    "2024-01-05T15:04:05Z",
    "2024-01-05T15:04:05.123456789+02:30",
    "2024-01-05T15:04:05",
    "2024-01-05T15:04:05Z\n",
    "2024-02-30T15:04:05Z",
    "2024-01-05T24:00:00Z",
    "2024-01-05 15:04:05",
    "2024-01-05 15:04:60",
    "2024-01-05",
    " 2024-01-05",
    "2024-1-5",
    "05 Jan 68 15:04 UTC",
    "05 Jan 69 15:04 CET",
    "29 Feb 23 15:04 UTC",
    "Monday, 05-Jan-24 15:04:05 MST",
    "Fri, 05 Jan 2024 15:04:05 GMT",
    "Fri, 05 Jan 2024 15:04:05 -0700",
    "Fri, 05 Foo 2024 15:04:05 GMT",
    "Fri Jan 05 15:04:05 +0530 2024",
    "Fri Jan  5 15:04:05 UTC 2024",
    "Fri Jan 05 15:04:05 2024",
    "Fri Jan 5 15:04:05 2024",
    "Fri Jan 15 25:04:05 2024",
    1706000000,
]
DETAILS = [
    *INVALID_JSON_OBJECTS,
    *(json.dumps({"booted": time}) for time in BOOT_TIMES),
    '{"Booted":"2024-01-05"}',
    '{"core_count":9007199254740993,"cpu_credits":1e3,"disk_optimized":"true","image_id":4}',
    '{"core_count":-2.99,"cpu_credits":"4","host_id":"15540B63-271D-4113-AF05-31700A319600"}',
    '{"core_count":9223372036854775808,"host_id":"x","monitoring":null}',
    '{"core_count":9.007199254740993e15,"monitoring":"off","cpu_credits":-0.1}',
    '{"core_count":1e30,"coreCount":2}',
    '{"core_count":1,"CoreCount":2,"coreCount":3,"ImageId":"i","Monitoring":[1]}',
    '{"monitoring":{"mode":"straße ä","alarms":["a", "b" ,"c"]},\n "booted":1}',
    '{"monitoring":{"mode":1,"alarms":[{"x":[]}]}}',
    '{"monitoring":{"alarms":{"0":"a"}},"containers":{"env":[{"value":1}]}}',
    '{"containers":[{"env":[{"value":"a"},{"name":"n"},{"value": [1, 2]}]},{"env":[]},{"env":7},'
    '3,{"env":[{"name":"n","value":null}]}]}',
]


def column(name, data_type="utf8", pk=None, not_null=False, unique=False, cursor=False):
    return (name, data_type, pk, not_null, unique, cursor)


ACCOUNT = column("account_id")
REGION = column("region")
TAG_MAP = column("tags", "json")
ARN = column("arn", pk=1, not_null=True)
TABLE_DEFINITIONS = [
    (
        "cloud_volumes",
        None,
        False,
        None,
        [ACCOUNT, REGION, ARN, column("size_gb", "int64", unique=True), TAG_MAP],
    ),
    ("cloud_volume_snapshots", "cloud_volumes", False, [], [ACCOUNT, ARN]),
    (
        "cloud_snapshot_grants",
        "cloud_volume_snapshots",
        False,
        [],
        [column("region", pk=2), column("account_id", pk=1)],
    ),
    (
        "cloud_users",
        None,
        False,
        ["email", "user_name", "tags.owner", None, "size_gb", "region.x"],
        [ACCOUNT, ARN, column("user_name", not_null=True), column("email"), TAG_MAP],
    ),
    (
        "cloud_mfa_devices",
        "cloud_users",
        False,
        ["tags", "tags.owner"],
        [ACCOUNT, ARN, TAG_MAP],
    ),
    ("cloud_addresses", None, False, [], [ACCOUNT, column("public_ip", unique=True)]),
    ("cloud_gateways", None, False, [], [ACCOUNT, REGION, ARN]),
    ("cloud_audit_events", None, True, [], [ACCOUNT, ARN]),
    ("cloud_audit_event_targets", "cloud_audit_events", False, [], [ACCOUNT]),
    ("cloud_queues", None, False, [], [ACCOUNT, ARN]),
    ("dns_zones", None, False, [], [ACCOUNT, ARN]),
]
ALL_TABLE_NAMES = [definition[0] for definition in TABLE_DEFINITIONS]
RUNS = [
    (1, "sync-1", "prod", utc(2024, 2, 27, 2, 0, 0, 120450), True, ALL_TABLE_NAMES),
    (2, "sync-2", "prod", utc(2024, 2, 28, 2), False, ALL_TABLE_NAMES),
    (
        3,
        "sync-3",
        "prod",
        utc(2024, 2, 28, 5),
        True,
        [*ALL_TABLE_NAMES, None, "cloud_users"],
    ),
    (4, "sync-4", "staging", utc(2024, 2, 28, 5), True, ALL_TABLE_NAMES[:3]),
    (5, "sync-5", "prod", utc(2024, 3, 1), True, ALL_TABLE_NAMES[1:]),
    (6, "sync-6", "prod ", utc(2024, 2, 29, 23, 59, 59, 999999), True, []),
    (7, "sync-7", "staging", utc(2024, 3, 2), False, ALL_TABLE_NAMES),
    (8, "sync-8", "sandbox", utc(2024, 3, 3), True, ALL_TABLE_NAMES),
]


def instances():
    """Build instance rows, cycling value lists of different lengths to cover many combinations."""
    sync_metadata = [(run[2], run[3]) for run in RUNS[:-1]] + [
        (None, RUNS[0][3]),
        ("prod", None),
    ]
    values = zip(
        cycle([utc(2024, 2, 29), utc(2024, 3, 1), utc(2024, 2, 27), utc(2024, 2, 28)]),
        cycle(sync_metadata),
        cycle([SKEWED_ACCOUNT_ID, "000000000001", "a", "a-", "5", "6", "7"]),
        cycle([None, "", "west-2", "-b", "east-1"]),
        cycle([None, "i-1", "(null)"]),
        cycle([*(f"arn:{n}" for n in range(25)), "arn:1 ", "ARN:1", "", None]),
        cycle(
            [
                ("small", "running"),
                ("small", "stopped"),
                (None, None),
                ("ß", "terminated"),
            ]
            * 2
        ),
        cycle(
            [
                None,
                utc(2016, 5, 8, 9, 30),
                utc(2016, 5, 8, 9, 30, 0, 1),
                utc(1969, 12, 31),
            ]
        ),
        cycle(
            [(96, 0.1, None, -1), (None, None, True, None), (2, 1e-7, False, -(2**63))]
            * 2
        ),
        cycle(
            [
                None,
                "",
                "15540B63-271D-4113-AF05-31700A319600",
                "15540b63271d4113af0531700a3196",
            ]
        ),
        cycle(EDGE_CASE_STRINGS),
        cycle([None, b"", b"\0\xff" * 60]),
        cycle([None, [], [None], ["a\0", None, "", "a\0"]]),
        cycle([None, (None, None, None), ("é\n", "", 3)]),
        cycle(TAGS),
        cycle(DETAILS),
    )
    rows = []
    for seq, value in zip(range(0, 480, 3), values):
        (
            received_at,
            run,
            account,
            region,
            instance,
            arn,
            state,
            launch_time,
            sizes,
            *rest,
        ) = value
        boot_id, text, data, *nested = rest
        identity = (seq, received_at, *run, account, region, instance, arn)
        rows.append(
            (*identity, *state, launch_time, *sizes, boot_id, text, data, text, *nested)
        )
    return rows + rows[5:8]


def generate_payloads():
    field_values = zip(
        cycle([SKEWED_ACCOUNT_ID, "b|c", 7, "b"]),
        cycle(["west-2", "a", None, "a|b", "east-1"]),
        cycle([f"arn:{n}" for n in range(6)] + [None]),
        cycle([20, "20", 1.5, 100]),
        cycle([False, True, "false"]),
        cycle([[], None, [1], "[]", []]),
        cycle(["ann", "bo", "Ann", "é\n", "cy", "di", "ed", "flo", "gus"]),
        cycle(["2024-01-05T15:04:05.5+01:00", "soon", "2024-01-05"]),
        cycle(
            [{"owner": "x", "env": ""}, None, [], {"env": "é", "n": 1, "owner": None}]
        ),
    )
    names = "account_id region arn size_gb encrypted attachments user_name create_time tags".split()
    for index, values in enumerate(field_values):
        record = dict(zip(names, values))
        record["email"] = [f"user{index}@corp.example", "", 5][index % 3]
        record["public_ip"] = f"240.0.0.{index % 7}"
        record["nat_gateway_addresses"] = [{"PublicIp": f"240.0.0.{index % 3}"}]
        if index % 9 == 0:
            record |= {"_row_id": "mine", "instance_id": "", "huge": 10**25}
        text = json.dumps(record, ensure_ascii=index % 2 == 0, indent=index % 3 or None)
        yield (
            INVALID_JSON_OBJECTS[index // 11 % len(INVALID_JSON_OBJECTS)]
            if index % 11 == 0
            else text
        )


def messages():
    table_names = [name for name in ALL_TABLE_NAMES if name != "cloud_queues"] + [
        "cloud_new",
        "_odd name/..%",
    ]
    row_keys = product(
        [1, 2, 3, 4, 5, 7, 99], table_names, ["r1", "r2", "r3", "r4", None]
    )
    rows = []
    for seq, ((run, name, row_id), payload) in enumerate(
        zip(row_keys, generate_payloads())
    ):
        if seq * seq % 7 in (0, 1):
            continue
        client = [SKEWED_ACCOUNT_ID, None, ""][seq % 3]
        parent_id = [None, "r1", "r2", "r3"][seq % 4]
        received_at = utc(2024, 3, 1) - timedelta(microseconds=seq % 2)
        rows.append(
            (
                seq * 10,
                received_at,
                run,
                "insert",
                name,
                client,
                row_id,
                parent_id,
                payload,
            )
        )
    rows.append(
        (9000, utc(2024, 3, 1), 5, "insert", "cloud_volumes", None, "r9", None, " {} ")
    )
    rows = [(*row, None, None) for row in rows]

    account_predicate = ("account_id", SKEWED_ACCOUNT_ID)
    region_predicate = ("region", "west-2")
    deletes = [
        (3005, "dns_zones", None),
        (9005, "cloud_gateways", [("OR", []), None, ("AND", None)]),
        (
            9015,
            "cloud_volumes",
            [("OR", [region_predicate, None, ("nope", "x"), ("arn", None)])],
        ),
        (
            9025,
            "cloud_users",
            [(None, [account_predicate]), ("OR", [region_predicate, ("region", "a")])],
        ),
        (9035, "cloud_addresses", [("AND", [account_predicate, ("account_id", "b")])]),
        (9045, "cloud_addresses", [("AND", [("size_gb", "100")])]),
        (9055, "cloud_mfa_devices", [("AND", [account_predicate, None])]),
        (5, "cloud_audit_events", []),
    ]
    null_fields = (None, None, None, None)
    rows += [
        (s, utc(2024, 3, 1), 5, "delete", n, *null_fields, g, None)
        for s, n, g in deletes
    ]
    errors = [
        (9100, 5, "cloud_volumes"),
        (9110, 6, "cloud_queues"),
        (9120, 3, "cloud_queues"),
    ]
    rows += [
        (s, utc(2024, 3, 1), r, "error", n, *null_fields, None, "denied")
        for s, r, n in errors
    ]
    return rows + rows[::17]


def make_metric_rows():
    names = [
        "resources",
        "errors",
        "duration",
        "start_time",
        "end_time",
        "panics",
        "other",
    ]
    values = zip(
        cycle([None, "", "c"]), cycle(names), cycle([5, None, 2_500_000, 0, 900])
    )
    row_keys = product([1, 3, 6, 99], ["cloud_volumes", "cloud_new"], range(9))
    rows = [
        (seq, run, utc(2024, 3, 1), name, *value)
        for seq, ((run, name, _), value) in enumerate(zip(row_keys, values))
    ]
    end_before_start = [("start_time", 2_999_999), ("end_time", 1_000_000)]
    rows += [
        (900 + n, 1, utc(2024, 3, 1), "t", "c", *value)
        for n, value in enumerate(end_before_start)
    ]
    return rows + rows[:4]


def catalog():
    a = column("a", pk=1, not_null=True)
    b = column("b")
    row_id = column("_row_id", "uuid")
    row_id_pk = column("_row_id", "uuid", 1, True)
    schema_changes = {
        "same": ([a, b], [b, a]),
        "widened": ([a], [a, b]),
        "narrowed": ([a, b], [a]),
        "required": ([a], [a, column("b", not_null=True)]),
        "new_key_part": ([a], [a, column("b", pk=2)]),
        "retyped": ([a, b], [a, column("b", "int64", pk=2, cursor=True)]),
        "reordered": (
            [a, column("b", pk=2)],
            [column("a", "utf8", 2, True), column("b", pk=1)],
        ),
        "cursor": ([a, b], [a, column("b", unique=True, cursor=True)]),
        "not_unique": ([a, column("b", unique=True)], [a, b]),
        "moved": ([a, row_id], [column("a"), row_id_pk]),
        "moved_to_new": ([a], [column("a"), row_id_pk]),
        "moved_and_dropped": ([a, row_id], [row_id_pk]),
        "first_key": ([b, row_id], [b, row_id_pk]),
    }
    names = [
        "x" * 63 + "a",
        "x" * 63 + "b",
        "_" + "x" * 63,
        "y" * 61 + "🙂",
        "größe",
        "GRÖßE",
        "__",
    ]
    rows = [
        ("c", 1, name, None, None, old) for name, (old, _) in schema_changes.items()
    ]
    rows += [
        ("c", 4, name, None, None, new) for name, (_, new) in schema_changes.items()
    ]
    return rows + [
        ("d", 1, "old", None, "older", [a]),
        ("d", 1, "taken", None, None, [b]),
        ("d", 1, "names", None, None, [column(name) for name in names]),
        ("d", 2, "taken", None, "old", [a, b]),
        ("d", 2, "twin", None, "old", [a]),
        ("d", 2, "fresh", None, "never", []),
        ("d", 7, "old", None, None, [a]),
        ("d", 7, "fresh", None, "fresh", [b]),
    ]


def posts():
    values = zip(
        cycle([utc(2022, 6, 30), utc(2022, 7, 1), utc(2022, 1, 1)]),
        cycle(range(1, 24)),
        cycle(["comment", "job", "comment", None, "Comment"]),
        cycle(["ann", "Ann", "", None, "ann", "é", "z"]),
        cycle([utc(2022, 1, 1), utc(2023, 1, 1), None, utc(2023, 1, 1, 0, 0, 0, 1)]),
        cycle(
            [
                None,
                "",
                "REMOTEly a Data Engineer",
                "software",
                "data  engineer",
                "remote",
            ]
        ),
        cycle(
            [
                None,
                "",
                " engineer",
                "🙂" * 900,
                "é\n" * 901,
                "SOFTWARE ENGINEERS",
                "x" * 901,
            ]
        ),
        cycle(
            [
                None,
                "https://InkPanel.Example/a",
                "inkpanelxexample",
                "a://É.b?c://d",
                "://#",
            ]
        ),
        cycle([(5, None, 0), (None, 1, None), (5, 2, 1)]),
        cycle(
            [(None, None), (True, None), (False, False), (None, True), (False, None)]
        ),
    )
    rows = [
        (seq, *value[:-2], *value[-2], *value[-1])
        for seq, value in zip(range(60), values)
    ]
    return rows + rows[-3:]


def post_fetches():
    def make_post(posted_at, **fields):
        return json.dumps(
            {"time": int(posted_at.timestamp()), "kids": [3, 1], "by": "", **fields}
        )

    early, late = utc(2022, 1, 1), utc(2023, 1, 1)
    rows = [
        (-1, 1, 200, make_post(utc(2021, 5, 5))),
        (1, 1, 200, make_post(early, score="12", dead=0, title=7)),
        (2, 1, 200, '{"time":1.5,"kids":"no","deleted":true}'),
        (3, 1, None, None),
        (3, 2, 429, "busy"),
        (3, 4, 200, make_post(utc(2021, 1, 1), parent=1)),
        (3, 5, 200, make_post(late)),
        (5, 1, 404, None),
        (6, 1, 200, " null "),
        (7, 1, 403, make_post(late)),
        (8, 1, 200, make_post(utc(2022, 4, 1))),
        (9, 1, 200, make_post(early)),
        (10, 1, 200, '{"time":'),
        (11, 1, 200, make_post(utc(2022, 10, 1))),
        (12, 7, 200, make_post(late)),
        (14, 1, 200, '{"time":true}'),
        (2**40, 1, 200, make_post(late)),
        (2**40 + 1, 1, 200, make_post(early)),
    ]
    return (
        rows + [(13, n, 200 if n == 7 else 503, "{}") for n in range(1, 8)] + rows[:3]
    )


def pages():
    def make_page(endpoint, scope, token, records, pagination_value=None, status=200):
        uses_next_link = endpoint in ("workspaces", "repositories")
        names = ("values", "next") if uses_next_link else (endpoint, "cursor")
        names = ("items", "page_count") if endpoint == "forms" else names
        return (
            endpoint,
            scope,
            token,
            status,
            json.dumps(dict(zip(names, (records, pagination_value)))),
        )

    payment = {
        "id": "p1",
        "amount_money": {"amount": 5, "currency": "EUR"},
        "tip_money": 3,
    }
    modified_payment = {
        "id": "p1",
        "amount_money": {"amount": "5"},
        "card_details": {"card": {}},
    }
    created_fields = {
        "created_on": "2019-06-02T00:00:00+02:00",
        "created_at": "2019-06-02T00:00:00Z",
    }
    rows = [
        make_page(
            "payments", "whole", "", [modified_payment, {"id": 2}, None, payment], "b"
        ),
        make_page("payments", "whole", "b", None, "a"),
        make_page("payments", "whole", "a", [{"id": ""}], ""),
        make_page("payments", "whole", "unlinked", [{"id": "lost"}], "a"),
        make_page("payments", "loop", "", [payment], "x"),
        make_page("payments", "loop", "x", [modified_payment], "x"),
        make_page("payments", "absent", "", [payment], "gone"),
        make_page("payments", "no start", "x", [payment]),
        make_page("payments", "failed", "", [payment], "x"),
        make_page("payments", "failed", "x", [modified_payment], "y", status=None),
        make_page("payments", "failed", "y", [modified_payment]),
        make_page("payments", "odd cursor", "", {"id": "p"}, 7),
        ("payments", "cut", "", 200, '{"payments":[{"id":"p"}'),
        make_page("new.list", "m1", "", [1, 2]),
        make_page(
            "locations",
            "m1",
            "",
            [{"id": "l1", "name": "old"}, {"id": "l1", "name": 1}],
        ),
        make_page(
            "locations", "m2", "", [{"id": "l1", "name": "shared"}, {"id": "empty"}]
        ),
        make_page("locations", "m3", "", [], status=500),
        make_page(
            "invoices",
            "l1",
            "",
            [{"id": "i1", "version": 1.0}, {"id": "i2", "version": 0}],
        ),
        make_page("invoices", "unlisted", "", [{"id": "i3"}]),
        make_page("refunds", "m3", "", [payment]),
        make_page("refunds", "stranger", "", [payment]),
        make_page("bookings", "m1", "", [{"id": "p1", "created_at": "soon"}]),
        make_page(
            "workspaces",
            "me",
            "",
            [{"uuid": "w1", "name": "n"}, {"uuid": "w2"}],
            "https://2",
        ),
        make_page(
            "workspaces", "me", "https://2", [{"uuid": "w3", "name": "n", "slug": "s"}]
        ),
        make_page(
            "repositories",
            "n",
            "",
            [{"uuid": "r1", **created_fields}, {"uuid": "r2", "created_on": "x"}],
        ),
        make_page("repositories", "s", "", [{"uuid": "r3", "language": ""}]),
        make_page("forms", "a", "1", [{"id": "f1", "title": "old"}], 3),
        make_page(
            "forms", "a", "2", [{"id": "f1", **created_fields}, {"id": "quiet"}], 2
        ),
        make_page("forms", "a", "3", [{"id": "f2"}], 3),
        make_page("forms", "b", "1", [{"id": "f1"}], "2"),
        make_page("forms", "b", "2", [{"id": "f2"}], 2),
        make_page("forms", "c", "01", [{"id": "f2"}], 1),
    ]
    return rows + rows[:2]


def responses():
    answers = [
        {"field": {"id": "q1"}, "type": "text", "text": ""},
        {"field": {"id": 2}, "type": "number", "number": -7},
        {"type": "number", "number": 1.5},
        {"field": [], "type": "boolean", "boolean": False},
        {"type": "choice", "choice": {"label": "Yes"}},
        {"type": "choices", "choices": ["a"]},
        {"type": 3},
        None,
    ]
    values = zip(
        cycle(["r1", "r2", "R1", "r1 ", "é"]),
        cycle(["f1", "f2", "f1", "unlisted"]),
        cycle([None, utc(2024, 1, 1)]),
        cycle(
            [utc(2024, 1, 9), utc(2024, 1, 5), None, utc(2024, 1, 9), utc(2024, 2, 9)]
            + [None]
        ),
        (utc(2024, 1, 10) + timedelta(days=2 * n) for n in range(40)),
        cycle(
            [
                '{"platform": "mobile"}',
                None,
                '{"platform":1}',
                "[]",
                '{"n":1.50}',
                "",
                "null",
            ]
        ),
        cycle(
            [
                json.dumps(answers),
                "[]",
                None,
                '{"a":1}',
                json.dumps(answers, indent=1),
                "[",
            ]
        ),
        cycle(["{}", None, '"x"']),
    )
    rows = list(values)
    return rows + rows[:2]


def sheet_fields():
    fields = [
        ("HTTPStatus v2Code", "number", None, 0, None, None, None, None, None),
        ("Weight (kg)", "number", None, None, None, None, None, None, None),
        ("Weight kg", "percent", None, 0, None, None, None, None, None),
        ("No.", "autoNumber", None, None, None, None, None, None, None),
        ("Done?", "formula", "checkbox", None, None, None, None, None, None),
        ("Größe's Price", "currency", None, 2, None, None, None, None, None),
        ("%", "rating", None, None, None, 5, None, None, None),
        ("Record ID", "rollup", None, None, None, None, None, None, None),
        ("Broken", "formula", None, None, None, None, None, None, None),
        ("Day", "date", None, None, None, None, "D/M/YYYY", "h:mma", "Asia/Kolkata"),
        ("Seen", "dateTime", None, None, None, None, None, None, "Europe/Berlin"),
        (
            "Made",
            "formula",
            "dateTime",
            None,
            None,
            None,
            "M/D/YYYY",
            "h:mma",
            "Mars/Olympus",
        ),
    ]
    base = ("appX", "My Base")
    rows = [
        (f"f{n}", *base, "s1", "unitList", *field) for n, field in enumerate(fields)
    ]
    return [*rows, ("g1", *base, "s2", "Empty", *fields[0])]


def sheet_records():
    scalars = [
        0,
        -1,
        2**63,
        2**64 - 1,
        2**64,
        1.5,
        "1",
        False,
        None,
        [],
        {"error": "#"},
        "",
    ]
    times = [
        "2024-03-31 02:30",
        "2024-10-27 02:30",
        "2024-10-27 2:30",
        "2024-10-27 24:00",
        "2024-10-27",
        "1/2/2024",
        "31/02/2024",
        "01/12/2024 12:05am",
        "1/12/2024 12:05pm",
        "1/12/2024 0:05am",
        "1/12/2024 8:30PM",
        "1/12/2024 8:30pm ",
    ]
    names = [field[5] for field in sheet_fields()]
    cells = [json.dumps(dict.fromkeys(names, value)) for value in scalars + times]
    rows = [
        (f"rec{n}", "s1", text)
        for n, text in enumerate([*cells, "{}", *INVALID_JSON_OBJECTS])
    ]
    return [*rows, rows[0], ("stray", "s9", "{}")]


def documents():
    words = " ".join(f"w{n}" for n in range(900))
    texts = [
        None,
        "",
        " \n\n \t",
        "🙂" * 2300,
        "x" * 898,
        words,
        f"short\n\n\n{words}\nline\r\n\n{'y' * 1000} tail\n\n{'z' * 999}\n\nend\n",
    ]
    return [(n, text, "web") for n, text in enumerate(texts)] + [(99, words, None)]


def generate_later_run_pages():
    """Cycle the form accounts, plus one new account, through empty, incomplete and missing listings."""
    accounts = sorted({scope for endpoint, scope, *_ in pages() if endpoint == "forms"})
    incomplete_body = json.dumps({"items": [{"id": "new"}], "page_count": 2})
    bodies = zip([*accounts, "newcomer"], cycle(["{}", incomplete_body, None]))
    return [("forms", account, "1", 200, body) for account, body in bodies if body]


def write_edge_case_tables(output_dir: Path) -> None:
    tables = [
        (datasets.RUNS, RUNS),
        (datasets.DECLARATIONS, TABLE_DEFINITIONS),
        (datasets.INSTANCES, instances()),
        (datasets.MESSAGES, messages()),
        (datasets.METRICS, make_metric_rows()),
        (datasets.CATALOG, catalog()),
        (datasets.POSTS, posts()),
        (datasets.POST_FETCHES, post_fetches()),
        (datasets.PAGES, pages()),
        (datasets.LATER_PAGES, generate_later_run_pages()),
        (datasets.RESPONSES, responses()),
        (datasets.SHEET_FIELDS, sheet_fields()),
        (datasets.SHEET_RECORDS, sheet_records()),
        (datasets.DOCUMENTS, documents()),
    ]
    for spec, rows in tables:
        records = [dict(zip(spec.names, row, strict=True)) for row in reversed(rows)]
        arrow_table = pa.Table.from_pylist(records, ddl_to_arrow_schema(spec.ddl))
        pq.write_table(arrow_table, output_dir / f"{spec.name}.parquet")

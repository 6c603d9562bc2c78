"""Small tables of edge-case rows. All are synthetic, including the deliberately corrupted ones."""

from advertide.functions.terms import INTENT_TERMS, TOPIC_TERMS
from tests.builders import ADVERT_TEXT, at, label, payload, make_post, records

ALL_TERMS_TEXT = " ".join(INTENT_TERMS + TOPIC_TERMS)

TEXTS = [
    None,
    "",
    " ",
    "Hiring!",
    "python kafka",
    "#JobOpening JavaScript",
    "HİRİNG an engineer for Aİ",
    "looking\u00a0for a developer",
    "Looking for\r\na Data\nEngineer",
    "rehiring_developers by email",
    "(hiring)devops,ml",
    "éhiringé 🙂cloud🙂",
    "hiring: html, then ML",
    'hiring "quoted" \\ tester\t\x00',
    "ΘΕΣΕΙΣ 募集 C++ and Node.js, vacancy",
    "RT @someone: hiring a developer",
    "rt @someone: hiring a developer",
    "RT @no colon, hiring software",
    "filler " * 4000 + "recruitment of a linux manager",
    ALL_TERMS_TEXT,
]

_LINKS = [
    "https://jobs.example/a?source=feed",
    "https://jobs.example/a#apply?now",
    "HTTPS://WWW.Jobs.Example:8443/A",
    "https://www.www.example",
    "https://www./nothing",
    "ftp:///no-host",
    "no-scheme.example/a?next=https://other.example",
    "?only-a-query",
    None,
]

_POINTS = [
    [0.0, 0.0],
    [-0.0, 0.0],
    [0.0, 0.1],
    [-0.1, -0.1],
    [180.0, 90.0],
    [-180.0, -90.0],
    [179.9, -90.0],
    [180.01, 0.0],
    [10.0, 91.0],
    [float("nan"), 1.0],
    [1.0, None],
    [1.0],
    [1.0, 2.0, 3.0],
    [],
]

_ENTITIES_WITH_NESTED_NULLS = {
    "hashtags": [
        None,
        {"tag": None},
        {"tag": "Job"},
        {"tag": "JOB"},
        {"tag": ""},
        {"tag": "İş"},
    ],
    "urls": [
        None,
        {
            "url": "https://s.example/1",
            "expanded_url": "https://long.example/1",
            "status": 399,
        },
        {
            "url": "https://s.example/1",
            "unwound_url": "https://final.example/1",
            "status": 400,
        },
        {
            "url": "https://s.example/2",
            "unwound_url": "https://final.example/1",
            "status": 200,
        },
    ],
}


def _make_posts() -> list[dict]:
    job_links = ["https://jobs.example/again"]
    link_times = [
        at(),
        at(),
        at(days=1),
        at(days=2, microseconds=1),
        at(days=2, hours=23),
        at(days=5),
    ]
    retweet_times = [
        at(microseconds=-1),
        at(),
        at(59),
        at(60),
        at(60, microseconds=1),
        None,
    ]
    post_overrides = [
        *(
            {"text": text, "created_at": at(i), "author_id": i % 3}
            for i, text in enumerate(TEXTS)
        ),
        *(
            {"text": text, "lang": lang, "source": None}
            for text in TEXTS
            for lang in (None, "EN")
        ),
        *(
            {"links": [link, link], "author_id": 10 + i}
            for i, link in enumerate(_LINKS)
        ),
        *(
            {"point": point, "text": ALL_TERMS_TEXT}
            for point in _POINTS
            for _ in range(3)
        ),
        *(
            {"links": job_links, "created_at": time, "author_id": None}
            for time in link_times
        ),
        *(
            {"text": f"RT @one: {ADVERT_TEXT}", "created_at": time}
            for time in retweet_times
        ),
        *(
            {"links": [f"x://c/{i}", f"x://c/{i + 1}"], "author_id": 90 - i}
            for i in range(9)
        ),
        {"entities": _ENTITIES_WITH_NESTED_NULLS, "geo": {"place_id": "only-a-place"}},
        {"entities": None, "geo": {"coordinates": {"coordinates": None}}},
        {
            "entities": {"hashtags": None, "urls": None},
            "created_at": None,
            "author_id": -4,
        },
        {"tags": [f"tag{i}" for i in range(70)] + ["job"]},
        {"tags": [f"tag{i}" for i in range(50, 100)]},
        {"tags": ["tag1", "tag99", "Hiring"], "source": "*", "lang": "unknown"},
        {"tags": ["island", "shore"]},
        {"tags": ["alone", "ALONE"]},
    ]
    posts = [
        make_post(post_id, **overrides)
        for post_id, overrides in enumerate(post_overrides, -10)
    ]
    return [
        *posts,
        *posts[::4],
        {"post_id": 2**63 - 1},
        make_post(9000, None, author_id=34),
    ]


MALFORMED_PAYLOADS = [
    " ",
    "not json",
    "null",
    "12",
    '"text"',
    "[]",
    f"[{payload()}]",
    payload()[:-1],
    payload()[:60],
    payload() + "}",
    payload() + " junk",
    payload() + payload(),
    f"{payload()},{payload()}",
    payload().replace('"', "'"),
    # Synthetic injection attempts that try to escape the JSON wrapper used to parse payloads.
    '{}],"items":[' + payload(),
    '{}],"items":[{},' + payload(),
    payload() + ',{"advertide_end_of_payload":true}]} junk',
    payload() + ',{"_mark":"guess"}],"other":[{}',
]

PAYLOADS_WITHOUT_DATA = [
    "{}",
    '{"errors":[{"title":"made-up disconnect notice"}]}',
    '{"data":null}',
    '{"data":[{"text":"hiring"}]}',
    '{"data":"text"}',
    '{"data":""}',
    '{"data":1.5}',
    '{"Data":{"text":"hiring"}}',
]

INVALID_TIMESTAMPS = [
    None,
    "",
    "garbage",
    "2025-02-29T06:00:00.000Z",
    "2025-03-27T24:00:00.000Z",
    "2025-03-27T06:00:60.000Z",
    "2025-03-27T06:00:00Z",
    "2025-03-27T06:00:00.0000Z",
    "2025-03-27 06:00:00.000Z",
    "2025-03-27T06:00:00.000+00:00",
    "2025-03-27T06:00:00.000z",
    "2025-03-27T06:00:00.000Z\n",
    "2025-3-27T06:00:00.000Z",
]

_ENTITIES = {
    "hashtags": [{"tag": "Job"}, {"tag": "JOB", "start": 3}, {"tag": None}, None],
    "urls": [{"images": [{"width": 1}, None]}, {"images": None}, None],
}

_PAYLOADS = [
    None,
    "",
    *MALFORMED_PAYLOADS,
    *PAYLOADS_WITHOUT_DATA,
    *(
        payload(created=time, id=f"undated {i}")
        for i, time in enumerate(INVALID_TIMESTAMPS)
    ),
    *(payload(text, at(i / 4), id=f"text {i}") for i, text in enumerate(TEXTS)),
    *(payload(created=at(seconds=s), author_id="edge") for s in (59.999, 60, 360, 661)),
    payload(id=12, author_id=34),
    payload(id="12", rules=["1", "1", "2", "4", "999", None]),
    payload(id="012", rules=["01"], author_id=None),
    payload(id=None, rules=["3"], novel={"a": [1]}, flag=True, ratio=1e300),
    payload(
        entities=_ENTITIES,
        geo={"coordinates": {"coordinates": [500, 1.5]}, "place_id": "p"},
    ),
    payload(entities={}, geo={"coordinates": {"coordinates": [1, 2, 3]}}),
    f" \t{payload()}\r\n",
    '{"matching_rules":null,"data":{"text":"hiring CI\\/CD \\ud83d\\ude42","id":"escaped"}}',
]


def _make_records() -> list[dict]:
    next_day_payloads = [
        payload(created=at(minutes)) for minutes in (0, 9.9, 10, 11, 24 * 60)
    ]
    midnight_payloads = [
        payload("hiring for Kafka", at(hours=42, seconds=s), id="k") for s in (-1, 0)
    ]
    return [
        *records(_PAYLOADS, at(12)),
        *records(next_day_payloads, at(days=1), first=65_534),
        *records(
            [payload("edited", None, id="12", author_id=None)], at(days=1), partition=7
        ),
        *records([None, "junk"], at(days=2), partition=7, first=2),
        *records(midnight_payloads * 5, at(days=4), partition=7, first=2**40),
        *records(
            [payload(ALL_TERMS_TEXT, at(days=5), entities=_ENTITIES)],
            at(days=5),
            partition=8,
        ),
        *records([payload(None, at(days=5, minutes=9))], at(days=5), partition=9),
    ]


def _make_feed_lines() -> list[tuple]:
    payloads = [None if value is None else value.encode() for value in _PAYLOADS]
    invalid_utf8 = [
        b"\xff",
        b"\xc3",
        b"\xed\xa0\x80",
        b"\xc0\xaf",
        payload().encode() + b"\x80",
    ]
    lines = [
        (i % 3 + 1, at(i / 2), line) for i, line in enumerate(payloads + invalid_utf8)
    ]
    lines += [(4, at(70), b""), (4, at(70), None), (5, at(10), b""), (404, at(), b"")]
    return [(line_id, *line) for line_id, line in enumerate(lines)]


_CONNECTIONS = [
    (1, 1, at(0), at(10), 200),
    (2, 1, at(5), at(7), 200),
    (3, 1, at(10), at(20), 200),
    (4, 1, at(60), None, 200),
    (5, 1, at(200), None, 200),
    (6, 1, at(20), at(20, seconds=1), 429),
    (7, 1, at(20), at(21), 503),
    (8, 1, at(60), None, None),
    (9, 1, at(65), at(65), 429),
    (10, 1, at(200), at(200), None),
    (11, 1, at(300), at(299), 200),
    (12, 1, at(400), at(401), 500),
    (13, 2, at(0), at(1), 429),
    (14, 2, at(6), at(7), 200),
]

RULE_TEXTS = [
    '(hiring OR "looking for") (Developer OR "data engineer") lang:en -is:retweet',
    "hiring",
    "C++ (node.js)",
    "#hiring .NET",
    "lang:en",
    "-is:retweet",
    "hiring lang:EN",
    "θεσεις 募集",
    "",
    "hiring OR python",
    "(hiring python)",
    "((hiring))",
    '"unclosed hiring',
]

_RULE_LINES = [
    (0, 9, " hiring\r\n"),
    (0, 3, f"\u00a0{RULE_TEXTS[0]}\n"),
    (1, 1, "C++ (node.js)"),
    (1, 2, "C++ (node.js)"),
    (2, 1, "lang:en"),
    (3, 1, "python"),
    (3, 2, " \n"),
    *((20, i, f"rule {i}") for i in range(6)),
    (21, 1, "🙂" * 512),
    (22, 1, "x" * 513),
]

_WATCH_TERMS = [
    ("tech_revised", "topic", " Kafka "),
    ("tech_revised", "intent", "VACANCY"),
    ("tech_revised", "intent", "hiring"),
    ("tech_revised", "topic", "c++"),
    ("tech_revised", "topic", "kafka"),
    ("tech_revised", "topic", "a,b"),
    ("tech_revised", "topic", None),
    ("both", "topic", "hiring"),
    ("both", "intent", "hiring"),
    ("both", "topic", "."),
    ("both", "topic", "İ"),
    ("both", "Topic", "python"),
    ("intent only", "intent", "\t"),
    ("topic only", "topic", "🙂"),
    ("unusable", "topic", "  "),
]


def _make_labels() -> list[dict]:
    return [
        *(label(post_id, post_id % 3 == 0, "software") for post_id in range(-10, 12)),
        label(1, True, "data", label_id=100),
        label(2, True, label_id=101, labeled_at=at(-1)),
        label(3, None, label_id=102, labeled_at=at(1)),
        label(123_456, True, "data"),
        label(9000, False),
    ]


EDGE_CASE_TABLES = {
    "posts": _make_posts(),
    "topic_records": _make_records(),
    "feed_lines": _make_feed_lines(),
    "feed_connections": _CONNECTIONS,
    "post_labels": _make_labels(),
    "committed_rules": [
        (i + 1, i // 2, text, None) for i, text in enumerate(RULE_TEXTS)
    ],
    "rule_lines": _RULE_LINES,
    "watch_terms": [(term_id, *term) for term_id, term in enumerate(_WATCH_TERMS)],
}

"""A small review-site dataset of edge cases. All texts, IDs and malformed lines are synthetic."""

import json
import random
from datetime import date, datetime, timedelta
from pathlib import Path

from tests.support import write_table

SENTIMENT_LEXICON = [
    {"word": word, "valence": valence, "booster": booster, "negator": negator}
    for word, valence, booster, negator in [
        ("good", 2.0, None, False),
        ("bad", -2.5, None, False),
        ("meh", 0.293, None, False),
        ("very", None, 0.293, False),
        ("slightly", None, -0.293, False),
        ("remarkably", 0.8, 0.293, False),
        ("hardly", 0.0, -0.293, True),
        ("not", None, None, True),
        ("never", None, None, True),
        ("no", -0.7, None, True),
        ("don't", None, None, True),
        ('"quoted\\', 1.0, None, False),
        ("café", 1.1, None, False),
        ("x", -0.4, None, False),
        ("😋", 3.0, None, False),
    ]
]
TAGS = {
    "the": "DT",
    "a": "DT",
    "to": "TO",
    "can": "MD",
    "order": "NN",
    "visit": "VB",
    "good": "JJ",
    "very": "RB",
    "where": "WRB",
    "was": "VBD",
    "family": "NN",
}
STOP_WORDS = ["the", "a", "to", "was", "don't", "not", "but"]

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\t\r\n",
    "123",
    "!!!",
    "5 stars",
    "end 42 ?!",
    "the was",
    "Don't go, it's WELL-made",
    "Café “bon” good　bad\vvery\fgood\n",
    "not a x 😋 good",
    "slightly meh but but hardly good",
    "to order the order to visit the visit can soup",
    "ly ing ed est less s",
    "very good but bad " * 600,
]

_WORDS = [entry["word"] for entry in SENTIMENT_LEXICON]
_WORDS += [*TAGS, "but", "soup", "rolls", "Slow,", "7", ""]
_BUSINESSES = ["hot"] * 4 + ["Hot", "b1", "b2", "b3", "unlisted", None]
_USERS = ["busy"] * 3 + ["u1", "u2", "stranger", None]

_EDGE_CASE_LINES = [
    ("review", '{"review_id":"j1","text":"first","useful":1}'),
    ("review", ' { "useful" : "-3", "text":"caf\\u00e9\\n", "review_id":"j1" } '),
    ("review", '{"review_id":"j1","text":"cut short'),
    (
        "review",
        '{"review_id":"J1","text":"","useful":"n/a","reply":{"text":"inner","useful":9}}',
    ),
    (
        "review",
        '{"review_id":7,"text":{"a":[1,true]},"useful":2.0,"business_id":false}',
    ),
    ("review", '{"review_id":"j2","useful":{"$numberInt":"4"},"date":"2017-02-30"}'),
    (
        "review",
        '{"review_id":"j3","useful":1e2,"date":{"$date":"2017-01-21T23:30:00-02:00"}}',
    ),
    (
        "review",
        '{"review_id":"j4","useful":{"$numberLong":"x"},"date":"2017-1-2","Text":"other"}',
    ),
    ("review", '{"review_id":"j5"} trailing'),
    ("review", '{"review_id":"j6"}{"review_id":"j7"}'),
    ("review", '[{"review_id":"j8"}]'),
    ("review", "{'review_id':'j9'}"),
    ("review", '{"review_id":null,"always_null":null}'),
    ("review", '{"reply":{"review_id":"nested"}}'),
    ("review", "{}"),
    ("review", "null"),
    ("review", ""),
    ("review", " \t"),
    (
        "business",
        '{"business_id":"b1","stars":4,"latitude":"1.5","is_open":"1","categories":[]}',
    ),
    (
        "business",
        '{"business_id":"b2","stars":4.0,"longitude":"east","hours":"[\\"Monday\\"]"}',
    ),
    (
        "business",
        '{"business_id":"b3","name":" A ","categories":["x",null,"x"],"hours":{"a":1}}',
    ),
    (
        "user",
        '{"user_id":"u1","elite":["None"],"friends":["u2","None",null,"u2"],"fans":"12"}',
    ),
    ("user", '{"user_id":"u2","elite":"None","member_since":"2015-11-20 10:00"}'),
    ("user", '{"user_id":"u3","fans":1.5,"vip":true}'),
    ("checkin", '{"business_id":"b1","time":["Mon-1:100"]}'),
    (
        "checkin",
        '{"business_id":"b1","time":["Fri-19:4","Fri-19:2",null,"Fri-24:1","fri-1:1"]}',
    ),
    (
        "checkin",
        '{"business_id":"b2","time":["Sun-0:0"," Sun-1:1","Sun-2:1\\n","Sun-3:-1",5]}',
    ),
    ("checkin", '{"business_id":"b3","time":"Fri-19:4"}'),
    ("tip", '{"business_id":"b1","text":"again","likes":"2","date":"2017-01-03"}'),
    ("tip", '{"business_id":"b1","text":"again","likes":"2","date":"2017-01-03"}'),
    ("tip", '{"user_id":"u1","text":"no business"}'),
    ("photo", '{"business_id":"b1","caption":"not one of the five datasets"}'),
    ("photo", '{"caption":"keyless"}'),
]


def write(folder: Path) -> str:
    rng = random.Random(5)
    texts = EDGE_CASE_TEXTS * 2 + [_text(rng) for _ in range(130)]
    reviews = [_make_review(rng, f"r{i:03d}", text) for i, text in enumerate(texts)]
    review_lines = [("review", json.dumps(review, default=str)) for review in reviews]
    tips = [{**review, "likes": review["useful"]} for review in reviews]
    lowercased_lines = [(name, line.lower()) for name, line in review_lines[40:50]]
    documents = _EDGE_CASE_LINES[::-1] + review_lines[3:] + lowercased_lines
    dirty_categories = ["Bar", None, "Bar", "bar"]
    tables = {
        "reviews": reviews + reviews[:5] + [reviews[40]] * 80,
        "review_updates": _make_change_feed(rng, reviews),
        "businesses": [
            {
                "business_id": "hot",
                "name": "Hot",
                "is_open": 1,
                "categories": dirty_categories,
            },
            {"business_id": "Hot", "city": "Here ", "is_open": 1, "categories": []},
            {"business_id": "b1", "is_open": 0, "categories": ["Bar"]},
            {"business_id": "b2", "categories": [None]},
            {"business_id": "b3", "is_open": 1},
            {"business_id": "unreviewed", "is_open": 1},
        ],
        "reviewers": [
            {"user_id": "busy", "name": "Busy"},
            {"user_id": "u1"},
            {"user_id": "U2"},
        ],
        "tips": tips + tips[:9] + [{}, {}],
        "json_lines": [
            {"line_id": i, "dataset": dataset, "line": line}
            for i, (dataset, line) in enumerate(_EDGE_CASE_LINES + review_lines[:-3])
        ],
        "collection_docs": [
            {"object_id": f"{i:024x}", "dataset": dataset, "document": line}
            for i, (dataset, line) in enumerate(documents)
        ],
        "tagged_sentences": [
            {"sentence_id": i, "tokens": [_make_token(rng) for _ in range(i % 9)]}
            for i in range(60)
        ],
        "sentiment_lexicon": SENTIMENT_LEXICON,
        "tag_lexicon": [{"word": word, "tag": tag} for word, tag in TAGS.items()],
        "stop_words": [{"word": word} for word in STOP_WORDS],
        "colloquial_reviews": [
            {"post_id": i, "text": text} for i, text in enumerate(EDGE_CASE_TEXTS)
        ],
        "sentiment_phrases": [
            {"phrase": "not bad", "valence": 1.0},
            {"phrase": "can't"},
        ],
    }
    for name, rows in tables.items():
        write_table(folder, name, rows)
    return str(folder)


def _text(rng: random.Random) -> str:
    return " ".join(rng.choices(_WORDS, k=rng.choice([1, 3, 5, 5, 12, 40])))


def _make_token(rng: random.Random) -> dict | None:
    word = rng.choice([*TAGS, "The", "Soups", "slowly", "", None])
    token = {"word": word, "tag": rng.choice([TAGS.get(word, "NN")] * 4 + ["VB", None])}
    return token if rng.random() < 0.95 else None


def _make_review(rng: random.Random, review_id: str, text: str | None) -> dict:
    return {
        "review_id": review_id,
        "business_id": rng.choice(_BUSINESSES),
        "user_id": rng.choice(_USERS),
        "stars": rng.choice([1, 3, 5, None]),
        "date": rng.choice(
            [date(2011, 12, 31), date(2012, 1, 1), date(2015, 6, 1), None]
        ),
        "text": text,
        "useful": rng.choice([0, 0, 1, -1, None, min(len(text or "") // 15, 30)]),
    }


def _make_change_feed(rng: random.Random, reviews: list[dict]) -> list[dict]:
    """Build a feed with timestamp ties, out-of-order events, writes after deletes and duplicates."""
    day = timedelta(days=1)
    delays = [0 * day, day, day + timedelta(microseconds=1), 6 * day]
    candidate_reviews = reviews[::3] + [
        _make_review(rng, f"new{i}", "good") for i in range(15)
    ]
    feed = []
    for update_id in range(200):
        original = rng.choice(candidate_reviews)
        text = rng.choice([original["text"], _text(rng), rng.choice(EDGE_CASE_TEXTS)])
        changed_at = datetime(2017, 1, rng.randint(1, 3), rng.choice([0, 23]))
        feed.append(
            {
                **_make_review(rng, original["review_id"], text),
                "update_id": update_id,
                "op": rng.choice(["insert", "insert", "update", "update", "delete"]),
                "changed_at": changed_at,
                "received_at": changed_at + rng.choice(delays),
            }
        )
    return feed + feed[::7]

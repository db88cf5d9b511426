"""Small edge-case tables with many ties, nulls, duplicates, hot keys and malformed lines.

All content, including the corrupted text, is synthetic test data.
"""

import random
from datetime import timedelta
from itertools import pairwise, product

from tests.support import START_TIME, Tweet

BOM = "\N{ZERO WIDTH NO-BREAK SPACE}"
NBSP = "\N{NO-BREAK SPACE}"
SMILE = "\N{GRINNING FACE}"

COMMON_WORDS = (
    "good bad lag love game fun slow best goo goods god aa aaa ab ba b".split()
)
EDGE_CASE_TOKENS = [
    *"not no never the of don't can't a@b #a#b #Win @bob_1 ##x @ PS5 GOOD 42 ...".split(),
    "caf\N{LATIN SMALL LETTER E WITH ACUTE}",
    "\N{KELVIN SIGN}ing",
    "\N{LATIN CAPITAL LETTER I WITH DOT ABOVE}stanbul",
    "\N{LINE SEPARATOR}",
    "\x85",
    "\x01",
    SMILE,
    "Neutrality",
    "z" * 70,
]
POLAR_LABEL_VARIANTS = ["Positive", "Negative"] * 5 + [
    "positive",
    "NEGATIVE",
    " Positive\t",
    "\x01negative",
]
LABELS = [
    *POLAR_LABEL_VARIANTS,
    "Neutral",
    "neutral",
    "Irrelevant",
    "",
    "Mixed",
    f"Positive{NBSP}",
]
TOPICS = ["Hot"] * 5 + ["hot", "Hot ", "", "Shop, Inc", 'The "X"', "A/B", SMILE]
RARE_WORDS = ["q" + "".join(letters) for letters in product("abcdefghijkl", repeat=2)]


def _random_text(chance: random.Random) -> str:
    tokens = chance.choices(
        COMMON_WORDS * 3 + EDGE_CASE_TOKENS + RARE_WORDS[:30],
        k=chance.choice([0, 1, 2, 3, 5, 8, 13]),
    )
    return "".join(
        token + chance.choice([" ", " ", " ", ", ", "\t", "!"]) for token in tokens
    )


def _tweets(chance: random.Random) -> list[Tweet]:
    tweets = []
    for index in range(260):
        posted_at = START_TIME + timedelta(
            hours=chance.randrange(0, 500, 12), microseconds=-(index % 2)
        )
        delay = timedelta(
            hours=chance.choice([0, 0, -1, 24, 24, 90]), microseconds=index % 3 // 2
        )
        tweets.append(
            Tweet(
                2**33 * (index - 5),
                chance.choice([*LABELS, None]),
                chance.choice(
                    [
                        _random_text(chance) + "\n" + _random_text(chance),
                        *[_random_text(chance)] * 8,
                        None,
                    ]
                ),
                chance.choice([*TOPICS, None]),
                chance.choice([7] * 8 + [None, *range(-10, 12)]),
                chance.choice([posted_at] * 12 + [None, posted_at.replace(year=1969)]),
                posted_at + delay,
            )
        )
    chain = ["x" + word for word in chance.sample(RARE_WORDS, 24)]
    texts = [" ".join(bigram) for bigram in pairwise(chain)] * 3
    texts += [" ".join(chance.sample(RARE_WORDS, 135)) for _ in range(6)] + [
        "lag " * 300
    ]
    tweets += [
        Tweet(index, "Negative", text, "Long")
        for index, text in enumerate(texts, start=1)
    ]
    tweets += [Tweet(999, "Positive", "not good good game", "Hot", 5)] * 170
    tweets += chance.choices(tweets, k=30)
    chance.shuffle(tweets)
    return tweets


def _random_export_line(chance: random.Random) -> str:
    group_id = str(chance.randrange(99))
    fields = [
        group_id,
        chance.choice(TOPICS),
        chance.choice(LABELS),
        _random_text(chance),
    ]
    quoted = ['"' + field.replace('"', '""') + '"' for field in fields]
    return chance.choice(
        [
            ",".join(fields),
            ",".join(fields[:1] + quoted[1:]),
            ",".join(fields[:3] + quoted[3:]),
        ]
        * 5
        + [",".join(fields[:size]) for size in (1, 2, 3)]
        + [
            ",".join(fields[:3]) + ',"' + fields[3],
            fields[3] + '"',
            fields[3],
            "",
            ",,,",
            " ",
        ]
        + ["9" * n_digits + ",A,Positive,wide id" for n_digits in (18, 19)]
        + [
            "group_id,topic_name,sentiment,text",
            BOM + "GROUP_ID,a",
            '1,"",Positive ,""',
        ]
    )


def _random_corpus_line(chance: random.Random) -> str:
    separator = chance.choice(
        [",", " "] * 6 + ["\t", " , ", ",,", "\x01 ", "\x01", ": ", NBSP, ""]
    )
    record = chance.choice(LABELS) + separator + _random_text(chance)
    return chance.choice(
        [record] * 15 + ["", " \x02", " Sentiment,Text ", '"Positive",good']
    )


def _random_count_line(chance: random.Random) -> str:
    word = chance.choice(
        COMMON_WORDS * 2
        + RARE_WORDS[:30]
        + [
            "",
            " Good",
            f"{NBSP}lag\x1f",
            '"a, b"',
            '"say ""hi"""',
            SMILE,
            "z" * 70,
            "z" * 71,
        ]
    )
    count = chance.choice(
        ["1", "2", "3", "31", "0", "-1", "-2", "+007", " 5 ", '"4"', str(2**40)] * 2
        + [
            "",
            "1.0",
            "1e3",
            "x",
            "- 1",
            str(2**63),
            '"1,942"',
            "1,",
            "\N{ARABIC-INDIC DIGIT ONE}",
        ]
    )
    label = chance.choice([*LABELS, '"Positive"'])
    return chance.choice(
        [f"{label},{word},{count}"] * 20 + ["", "a,b", "sentiment,word,count"]
    )


def _files(
    chance: random.Random, make_line, line_counts: dict[str, int], **first_lines
) -> list[tuple]:
    """Generate line-table rows from interleaved files, with sparse positive and negative ids."""
    file_names = [name for name, n_lines in line_counts.items() for _ in range(n_lines)]
    chance.shuffle(file_names)
    lines = [(name.replace("_", "."), line) for name, line in first_lines.items()]
    lines += [(name, make_line(chance)) for name in file_names]
    ids = sorted(chance.sample(range(-(2**61), 2**61), len(lines)))
    rows = [(line_id, *line) for line_id, line in zip(ids, lines)]
    chance.shuffle(rows)
    return rows


def _random_requests(chance: random.Random, tweets: list[Tweet]) -> list[tuple]:
    terms = [
        *COMMON_WORDS,
        *EDGE_CASE_TOKENS,
        *RARE_WORDS[25:35],
        *["good"] * 20,
        None,
        "",
        " ",
        f" GOOD{NBSP}",
        "best!",
    ]
    terms += [
        "good good",
        "not good",
        "Good, game",
        "lag " * 40,
        "lag " * 301,
        "the of",
        "a, b",
    ]
    terms += ["gooo", "aaaa", "a", "bd", "z" * 69, "z" * 35 + "y" + "z" * 35, SMILE * 2]
    requests = [
        (
            index,
            term,
            chance.choice(tweets).received_at - timedelta(microseconds=index % 2),
        )
        for index, term in enumerate(terms * 2)
    ]
    return requests + chance.choices(requests, k=20) + requests[:1] * 100


def tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate the rows of all six tables, keyed by table name."""
    chance = random.Random(seed)
    tweets = _tweets(chance)
    corpus_line_counts = {
        "a.csv": 150,
        "a.txt": 60,
        "b c%.csv": 60,
        "c.txt": 20,
        "C.csv": 20,
        "d.dat": 20,
    }
    return {
        "tweet_feed": tweets,
        "export_lines": _files(
            chance,
            _random_export_line,
            {"a.csv": 300, "b.csv": 60, "c.csv": 30, "d.csv": 4},
            a_csv=f"{BOM} Group_ID,topic_name,sentiment,text\t",
            b_csv="group_id,sentiment,topic_name,text",
            c_csv="before any record",
        ),
        "corpus_lines": _files(
            chance,
            _random_corpus_line,
            corpus_line_counts,
            e_csv="",
            e_txt="Positive the",
        ),
        "count_lines": _files(chance, _random_count_line, {"a.csv": 220, "b.csv": 80}),
        "lookup_requests": _random_requests(chance, tweets),
        "custom_stop_words": [
            *[
                (" GAME ", None),
                ("game", None),
                ("lag", "Hot"),
                ("lag", "Hot"),
                ("fun", ""),
            ],
            *[(None, None), ("", "Hot"), ("good bad", None), ("love", "Unknown")],
            *[(word, "hot") for word in RARE_WORDS[:20]],
        ],
    }

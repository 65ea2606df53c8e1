"""Small synthetic versions of all input tables, populated with edge cases for testing."""

import random
from datetime import UTC, datetime, timedelta

NAN, INF = float("nan"), float("inf")
LOWEST, HIGHEST = -(2**63), 2**63 - 1
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
DAY_SECONDS = 86_400

USERS = [LOWEST, -7, 0, 2**31, HIGHEST, *range(1, 116)]
POPULAR_ITEMS = [LOWEST, -3, 0, 2**40, HIGHEST, *range(1, 12)]
LONG_TAIL_ITEMS = list(range(100, 160))
BUSY_USER, HOT_ITEM = 1, 2

_random = random.Random(11)


def _to_datetime(seconds: float) -> datetime:
    return EPOCH + timedelta(seconds=seconds)


def _random_rating() -> float:
    return _random.randint(1, 10) / 2


def _ratings() -> list[tuple]:
    rows = []
    for user in USERS:
        user_bias = _random.uniform(-1, 1)
        for index, item in enumerate(POPULAR_ITEMS):
            if _random.random() < 0.9:
                noise = _random.gauss(0, 0.25 + index % 4 * 0.25)
                rating = min(
                    5.0, max(0.5, round(2 * (2.6 + index / 10 + user_bias + noise)) / 2)
                )
                rows.append(
                    (user, item, rating, _random.randint(0, 4) * DAY_SECONDS // 2)
                )
        tail_items = (
            LONG_TAIL_ITEMS if user == BUSY_USER else _random.sample(LONG_TAIL_ITEMS, 2)
        )
        rows += [
            (user, item, _random_rating(), _random.choice([None, 0, DAY_SECONDS]))
            for item in tail_items
        ]
    rows += [
        (BUSY_USER, item, _random_rating(), DAY_SECONDS + item % 3)
        for item in range(200, 260)
    ]
    rows += [(user, 300 + user % 40, _random_rating(), 5) for user in range(1000, 1050)]
    rows += [(999, HOT_ITEM, 5.0, 7)] * 1000
    return rows + [
        (None, None, None, None),
        (None, 1, 4.0, 1),
        (2, None, 4.0, 1),
        (2, 1, None, 9 * DAY_SECONDS),
        (2, 1, NAN, 9 * DAY_SECONDS),
        (2, 1, NAN, 9 * DAY_SECONDS),
        (2, 1, INF, 9 * DAY_SECONDS),
        (2, 3, 0.0, 9 * DAY_SECONDS),
        (2, 3, 5.5, 9 * DAY_SECONDS),
        (3, 1, 2.0, 9 * DAY_SECONDS),
        (3, 1, 3.25, 9 * DAY_SECONDS),
        (3, 400, 5.0, None),
        (3, 400, 1.0, LOWEST),
        (3, 401, 3.3, HIGHEST),
        (4, 1, 4.0, HIGHEST),
        (4, 3, 4.5, -5),
    ]


def _movies() -> list[tuple]:
    edge_case_rows = [
        (LOWEST, "Twin", "Drama|drama| Drama "),
        (-3, "Twin", "|"),
        (0, "twin", None),
        (HIGHEST, None, ""),
        (1, "", "Comedy||Crime"),
        (2, "Café", "(none)"),
        (3, "Café", "ÉPOPÉE"),
        (4, "\U0001f3ac", "Comedy"),
        (5, "￥", "Comedy"),
        (6, 'A, "B"', "Crime"),
        (7, None, "Crime"),
        (8, "Twin ", "Crime"),
        (5000, "Never rated", "Western"),
    ]
    return edge_case_rows + [
        (item, f"Niche {item % 25}", "Space") for item in LONG_TAIL_ITEMS[:50]
    ]


# Raw CSV input with deliberately malformed lines.
RATING_LINES = [
    "1,2,3.5,4",
    "1,2,3.5,4",
    '"1","2","3","4"\r',
    ' +1 , "-2" , 05.0 , ',
    "",
    "\r",
    " ",
    "1,2,3.5,4\r\r",
    "userId,movieId,rating,timestamp",
    "1;2;3.5;4",
    "1,2,3,5,4",
    "1,2",
    ",,,",
    '"",2,3,4',
    '" 1",2,3,4',
    '",2,3,4',
    "1,2,.5,4",
    "1,2,3.,4",
    "1,2,1e0,4",
    "1,2,NaN,4",
    "1,2,4d,4",
    "1.0,2,3,4",
    "\t1,2,3,4",
    "١,2,3,4",
    f"{HIGHEST},{LOWEST},5,{'0' * 30}7",
    f"{HIGHEST + 1},2,3,4",
    "1,2,0.49,4",
    "1,2,-1,4",
    "1,2,3," + "9" * 5000,
]

MOVIE_LINES = [
    "1,Plain,Drama",
    '1,"Later, The",Drama\r',
    '"20","""Quoted"" twice",""',
    '21,"""",',
    "22, back\\slash ,a|b",
    "+023,,",
    '6,"A, ""B""",Crime',
    "7,,Crime",
    "8,,",
    '24,"' + 'long "" ' * 3000 + '",Epic',
    "",
    "\r",
    "movieId,title,genres",
    "25,Unquoted, The,Drama",
    '26,Stray "quote",Drama',
    '27,"Unclosed,Drama',
    '28,"Closed"early,Drama',
    '29, "Padded",Drama',
    " 30,Padded id,Drama",
    ",No id,Drama",
    f"{HIGHEST + 1},Huge id,Drama",
    "31,Short",
]


def _lines(header: str, body: list[str]) -> list[tuple]:
    files = {
        "a.csv": [header, *body],
        "header_only.csv": [header],
        "b.csv": [header, *body[:4]],
    }
    rows = [
        (name, line_number, line)
        for name, lines in files.items()
        for line_number, line in enumerate(lines, 1)
    ]
    return [(line_id, *line) for line_id, line in enumerate(rows, 1)]


def _rating_feed() -> list[tuple]:
    events = []
    for _ in range(500):
        op = _random.choices(["rate", "delete"], [3, 1])[0]
        ts = _random.randint(0, 6) * DAY_SECONDS // 2
        user, item = _random.choice([*USERS[:25], 2000, 2001]), _random.choice(
            [*POPULAR_ITEMS, *LONG_TAIL_ITEMS[:4], 900]
        )
        delay = _random.choice(
            [
                0,
                0,
                1,
                2 * DAY_SECONDS,
                2 * DAY_SECONDS + 0.5,
                -2 * DAY_SECONDS,
                -2 * DAY_SECONDS - 0.5,
                9 * DAY_SECONDS,
            ]
        )
        events.append(
            (
                user,
                item,
                op,
                _random_rating() if op == "rate" else None,
                ts,
                _to_datetime(ts + delay),
            )
        )
    events += [
        (user, 5, "delete", None, 9 * DAY_SECONDS, _to_datetime(9 * DAY_SECONDS))
        for user in USERS[:70]
    ]
    events += [
        (user, item, "rate", 4.0, DAY_SECONDS, _to_datetime(DAY_SECONDS))
        for user in range(3000, 3055)
        for item in (901, 902)
    ]
    events += [
        (1000, 300, "delete", 3.0, 5, EPOCH),
        (None, 1, "rate", 3.0, 1, EPOCH),
        (1, None, "delete", None, 1, EPOCH),
        (1, 1, "rate", 3.0, None, EPOCH),
        (1, 1, "rate", NAN, 20 * DAY_SECONDS, EPOCH),
        (1, 1, "rate", None, 20 * DAY_SECONDS, EPOCH),
        (1, 1, "RATE", 3.0, 20 * DAY_SECONDS, EPOCH),
        (1, 1, None, 3.0, 20 * DAY_SECONDS, EPOCH),
        (6, 1, "rate", 3.3, HIGHEST, EPOCH),
        (6, 903, "rate", 1.0, LOWEST, EPOCH),
        (7, 903, "rate", 1.0, -1, _to_datetime(-0.5)),
    ]
    rows = [(event_id, *event) for event_id, event in enumerate(events, -5)]
    return rows + rows[::9] + rows[1:2] * 300


def _score_log() -> list[tuple]:
    scores = []
    for _ in range(900):
        model = _random.choice(["live", "live", "trial", "trend"])
        user = _random.choice([BUSY_USER] * 6 + USERS[:10])
        item = _random.choice(
            [*POPULAR_ITEMS, *LONG_TAIL_ITEMS[:30], 7777]
            if user == BUSY_USER
            else POPULAR_ITEMS
        )
        rating = _random.choice([_random_rating()] * 8 + [None, NAN, 7.0])
        prediction = _random.choice(
            [round(_random.uniform(-1, 7), 3)] * 8
            + [3.5, 3.5, 0.0, -0.0, None, NAN, INF]
        )
        scores.append((model, user, item, rating, prediction))
    scores += [
        ("live", BUSY_USER, item, _random_rating(), item % 3 / 1)
        for item in range(8000, 8400)
    ]
    scores += [("Live", 1, 1, None, 3.0), ("broken", 1, 1, 4.0, NAN)]
    rows = [(score_id, *score, EPOCH) for score_id, score in enumerate(scores)]
    return rows + rows[::20]


def _shown_lists() -> list[tuple]:
    def generate_entry():
        item = _random.choice(
            [*POPULAR_ITEMS, *POPULAR_ITEMS, *LONG_TAIL_ITEMS[:5], 401, 7777, None]
        )
        return _random.choice([(item, _random.random())] * 9 + [(item, None), None])

    impressions = []
    for _ in range(300):
        user = _random.choice([BUSY_USER] * 15 + [*USERS[:12], None])
        shown_at = _to_datetime(
            _random.randint(-2, 4) * DAY_SECONDS // 2
            + _random.choice([0, 0, 0.5, -0.5, -1])
        )
        impressions.append(
            (
                user,
                shown_at,
                [generate_entry() for _ in range(_random.choice([1, 3, 10, 25]))],
            )
        )
    impressions += [
        (2, _to_datetime(-DAY_SECONDS), None),
        (2, _to_datetime(-DAY_SECONDS), []),
        (3, _to_datetime(-DAY_SECONDS), [(401, 1.0)]),
    ]
    rows = [(list_id, *impression) for list_id, impression in enumerate(impressions)]
    return rows + rows[::7] + rows[-3:]


def _vectors(ids: list[int]) -> list[tuple]:
    duplicate = [0.5] * 10
    edge_case_vectors = [
        duplicate,
        [0.0] * 10,
        [],
        duplicate,
        [1.0] * 5,
        [1.0] * 11,
        [NAN] * 10,
        [INF] + duplicate[1:],
        [None] + duplicate[1:],
    ]
    valid_vectors = [[_random.randint(-2, 5) / 4 for _ in range(10)] for _ in ids]
    return list(zip(ids, valid_vectors[:3] + edge_case_vectors + valid_vectors[3:]))


TABLES = {
    "ratings": _ratings(),
    "movies": _movies(),
    "rating_lines": _lines("userId,movieId,rating,timestamp", RATING_LINES),
    "movie_lines": _lines("movieId,title,genres", MOVIE_LINES),
    "rating_feed": _rating_feed(),
    "score_log": _score_log(),
    "shown_lists": _shown_lists(),
    "user_vectors": _vectors([BUSY_USER, *USERS[:5], *USERS[6:50], 4000]),
    "movie_vectors": _vectors(
        [
            *POPULAR_ITEMS[:3],
            *LONG_TAIL_ITEMS[:40],
            *POPULAR_ITEMS[3:14],
            *range(9000, 9900),
        ]
    ),
}

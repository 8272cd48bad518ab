"""Small test datasets. All rows are synthetic, and the malformed lines are intentional."""

import math
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

_RATING_COLUMNS = [
    ("user_id", "int64"),
    ("movie_id", "int64"),
    ("rating", "double"),
    ("rated_at", "int64"),
]
_LINE_COLUMNS = [("line_id", "int64"), ("line", "string")]
_FEATURE_COLUMNS = [(f"f{axis}", "double") for axis in range(4)]

COLUMNS = {
    "ratings": _RATING_COLUMNS,
    "rating_updates": [*_RATING_COLUMNS, ("delivery", "int32")],
    "viewers": [
        _RATING_COLUMNS[0],
        ("gender", "string"),
        ("age", "int32"),
        ("occupation", "int32"),
        ("zip", "string"),
    ],
    "movies": [("movie_id", "int64"), ("title", "string"), ("genres", "string")],
    "test_pairs": _RATING_COLUMNS[:2],
    "specimens": [
        ("point_id", "int64"),
        ("site_id", "int64"),
        *_FEATURE_COLUMNS,
        ("label", "string"),
    ],
    "ratings_dat": _LINE_COLUMNS,
    "users_dat": _LINE_COLUMNS,
    "movies_dat": _LINE_COLUMNS,
    "ratings_csv": _LINE_COLUMNS,
    "test_pairs_csv": _LINE_COLUMNS,
    "specimens_csv": [("line_id", "int64"), ("file_id", "int64"), ("line", "string")],
}

POPULAR_MOVIE_ID = 7_000_000_000

_RATING_DAT_EDGE_CASES = [
    "",
    " ",
    "007::0101::5::1",
    "1::101::5::1\n",
    "1::101::5::1::",
    "1:::101::5::1",
    "1::101::4.5::1",
    "1::101::0::1",
    "1::101::05::1",
    "+1::101::5::1",
    "\N{ARABIC-INDIC DIGIT ONE}::101::5::1",
    "1234567890123456789::101::5::1",
    "1,101,5,1",
    "1::101::5::1" * 500,
]
_USER_DAT_EDGE_CASES = [
    "",
    "3::F::::::",
    "003::M::x::1234567890::",
    "4::f::1::1::1",
    "6::F::1::1",
    "7::F::1::1::1::1",
    "8::F:::1::2:::",
    "9::M::007:: 1::00501-1",
    "10::M ::1::1::1",
]
_MOVIE_DAT_EDGE_CASES = [
    "",
    "100::::Spy",
    '101::"Quoted, or not (1999)  ::Spy|Spy| Spy||',
    "102::A::B::C",
    "103::No genres::",
    "104::(1999)::|",
    "105:: (2001)::Épopée|Zoo|𝔊",
    "106::Part: Two (19999):::Spy",
    f"107::{'long: ' * 3000}(1980)::Farce",
    "108::T (1990)\t::Spy",
]
_RATING_CSV_EDGE_CASES = [
    "u,m,r,t",
    "",
    "1,101,5.000000000000000001",
    "1,102,0.499999999999999999",
    "1,103,005.00",
    "2,104,3.3,,,",
    "2,105,.5",
    "2,106,4.",
    '"2",107,4',
    "2,108,-1",
    "2,109,1e0",
    "2, 110,4",
    "2;110;4",
    "2,110",
    "2,111,00.5",
]


def write_table(path, name, rows):
    """Write ``rows`` to a single Parquet file using the schema of the table ``name``."""
    schema = pa.schema(COLUMNS[name])
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        path,
    )


def write_tables(folder, tables):
    """Write every table to ``folder``; those missing from ``tables`` are written empty."""
    for name in COLUMNS:
        write_table(Path(folder) / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def make_edge_case_tables():
    """Generate every table with nulls, NaN, duplicates, ties, unmatched keys, extreme IDs and near-valid lines."""
    rng = random.Random(11)
    users = [-13, 0, *range(1, 59), 2**40, 999_999_999_999_999_999]
    clean = _make_rating_events(rng, users)
    ratings = clean + _add_dirty_rows(rng, clean)
    test_pairs = [
        row[:2] for row in rng.sample(clean, 60) + [row for row in clean if row[0] == 5]
    ]
    test_pairs += [*test_pairs[:5], (1, 999), (888, 100), (888, 999)]
    return {
        "ratings": ratings,
        "rating_updates": _make_updates(rng, clean),
        "viewers": [_make_viewer(rng, user) for user in [*users[:-3], 777]],
        "movies": [
            _make_movie(rng, movie) for movie in sorted({row[1] for row in clean})[2:]
        ],
        "test_pairs": test_pairs,
        "specimens": _make_specimens(rng),
        "ratings_dat": _add_line_ids(
            [f"{u}::{m}::{math.ceil(r)}::{t}" for u, m, r, t in clean + clean[:40]]
            + _RATING_DAT_EDGE_CASES
        ),
        "users_dat": _add_line_ids(
            [f"{user}::{rng.choice('MMF')}::25::3::01234" for user in users[:-2]]
            + _USER_DAT_EDGE_CASES
        ),
        "movies_dat": _add_line_ids(
            ["{}::{}::{}".format(*_make_movie(rng, movie)) for movie in range(100, 125)]
            + _MOVIE_DAT_EDGE_CASES
        ),
        "ratings_csv": _add_line_ids(
            [
                "u,m,r,t",
                *(f"{u},{m},{r},{t}" for u, m, r, t in ratings),
                *_RATING_CSV_EDGE_CASES,
            ]
        ),
        "test_pairs_csv": _add_line_ids(
            [
                "3,101",
                *(f"{u},{m}" for u, m in test_pairs),
                "3,101",
                "4",
                "4,x",
                "4,102,",
                "",
            ]
        ),
        "specimens_csv": _make_point_lines(rng),
    }


def _add_line_ids(lines):
    return [(3 * index + 2, line) for index, line in enumerate(lines)][::-1]


def _make_rating_events(rng, users):
    """Generate ratings for three user communities, two with overlapping movies, plus one movie most users rate."""
    events = []
    for index, user in enumerate(users):
        first_movie = (100, 108, 200)[index % 3]
        movies = [
            movie
            for movie in range(first_movie, first_movie + 10)
            if rng.random() < (0.85 if movie < first_movie + 3 else 0.25)
        ]
        for movie in movies + [POPULAR_MOVIE_ID] * (index % 8 > 0):
            rating = (
                3.0 if user == 9 else rng.choice([0.5, 2.0, 3.0, 3.5, 4.0, 5.0, 5.0])
            )
            events.append(
                (user, movie, rating, 1_600_000_000 + 40_000 * rng.randrange(30))
            )
    return events


def _add_dirty_rows(rng, events):
    invalid_ratings = [None, math.nan, math.inf, 0.0, 5.5, -1.0]
    rows = rng.sample(events, 20)
    rows += [
        (u, m, rng.choice([1.0, 4.5]), t + rng.choice([-1, 0, 1]))
        for u, m, _, t in rng.sample(events, 30)
    ]
    rows += [
        (u, m + rng.choice([0, 1]), rng.choice(invalid_ratings), t + 5)
        for u, m, _, t in rng.sample(events, 20)
    ] * 2
    unrated_rows = [
        (user, movie, rating, -5)
        for user, rating in ((555, None), (556, math.nan))
        for movie in range(3)
    ]
    return rows + unrated_rows


def _make_updates(rng, events):
    rows = _add_dirty_rows(rng, events)
    rows += [
        (
            rng.choice([1, 2, 3, 30, 600, 601]),
            rng.randrange(100, 112),
            4.5,
            1_700_000_000 + i,
        )
        for i in range(50)
    ]
    rows += [(602, 400, 1.0, -1)]
    return [(*row, rng.choice([-2, 0, 1, 2, 9])) for row in rows + rows[-20:]]


def _make_viewer(rng, user):
    gender = rng.choice(["M"] * 14 + ["F"] * 6 + ["m", "F ", "", None])
    return (
        user,
        gender,
        rng.choice([1, 25, 56, None]),
        rng.choice([0, 20, None]),
        rng.choice(["00501", None]),
    )


def _make_movie(rng, movie):
    genres = [
        "Spy",
        "Spy|Farce",
        "Farce|Spy",
        "Spy|Spy|",
        "spy",
        " Farce|Épopée",
        "Chase|Zoo|𝔊",
        "",
        None,
    ]
    return (
        movie,
        rng.choice([f'"Film", part {movie} (1999)', "Ünt", None]),
        rng.choice(genres),
    )


def _make_point(rng):
    center = rng.choice([(1, 1, 1, 1), (2, 1, 1, 1), (5, -3, 0, 2)])
    return tuple((10 * value + rng.randrange(-2, 3)) / 10 for value in center)


def _make_specimens(rng):
    labels = ["alba", "alba", "Alba", " alba ", "Ébra", "ébra", "zeta", "", None]
    rows = [
        (site, *_make_point(rng), rng.choice(labels))
        for site in [1] * 45 + [2] * 12 + [3] * 2 + [-4]
    ]
    rows += [(5, 2.0, 2.0, -0.0, 2.0, None)] * 5 + [
        (1, 2.0, 2.0, 0.0, 2.0, "zeta"),
        (2, 9e5, 0.0, 0.0, -7.5, "far"),
    ]
    rows += [
        (1, invalid_value, 1.0, 1.0, 1.0, "alba")
        for invalid_value in (None, math.nan, math.inf, -math.inf)
    ]
    return [
        (point_id, *row)
        for point_id, row in zip(rng.sample(range(-50, 2**40), len(rows)), rows)
    ]


def _make_point_lines(rng):
    file_ids = [1] * 30 + [2] * 9 + [3] * 2
    labels = ["alba", "Zeta", " é", "it's,note"]
    lines = [
        (file_id, ",".join([*map(str, _make_point(rng)), rng.choice(labels)]))
        for file_id in file_ids
    ]
    lines += [(4, "1.50,01,-0.0,1,same")] * 6
    lines += [
        (5, line)
        for line in (
            "",
            "1,2,3,4",
            "1,2,3,4,",
            "?,2,3,4,a",
            "NaN,2,3,4,a",
            "1.,2,3,4,a",
            "1, 2,3,4,a",
        )
    ]
    rng.shuffle(lines)
    return [(2 * index, *line) for index, line in enumerate(lines)]

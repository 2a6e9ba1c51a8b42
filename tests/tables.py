"""Build small input tables. All names, URLs and texts are synthetic, and malformed data is intentional."""

from __future__ import annotations

import json
import random
import uuid
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from chartverse.schemas import CHART_FIELDS, ENDPOINTS, TABLE_SCHEMAS
from tests.model import values
from tests.model.facts import Row

START = datetime(2022, 12, 29, tzinfo=UTC)
HEADER = ",".join(CHART_FIELDS)

_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def arrow_table(name, rows):
    columns = (column.split() for column in TABLE_SCHEMAS[name].split(","))
    return pa.Table.from_pylist(
        list(rows), pa.schema({column: _TYPES[dtype] for column, dtype in columns})
    )


def make_df(spark, name, rows):
    return spark.createDataFrame(arrow_table(name, rows))


def write_tables(directory: Path, **tables) -> str:
    """Write each input table as a single Parquet file. Omitted tables are written empty."""
    for name in TABLE_SCHEMAS:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), directory / f"{name}.parquet"
        )
    return str(directory)


def append_table_file(directory: Path, name: str, rows) -> None:
    """Atomically add one Parquet file to a table directory."""
    table_dir = directory / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow_table(name, rows), table_dir / ".arriving")
    (table_dir / ".arriving").rename(table_dir / f"{uuid.uuid4().hex}.parquet")


def write_chart_file(root: Path, dataset: str, chart_date: str, *lines: str) -> Path:
    """Write one weekly chart file with the columns uri, artist_names and track_name."""
    file = root / dataset / f"regional-xa-weekly-{chart_date}.csv"
    file.parent.mkdir(parents=True, exist_ok=True)
    file.write_bytes(
        "\r\n".join(["uri,artist_names,track_name", *lines, ""]).encode("utf-8-sig")
    )
    return file


def chart_line(
    uri,
    title="Song",
    artists="Artist",
    *,
    dataset="old",
    week=0,
    line_no=2,
    market="xa",
    **fields,
):
    chart_date = START.date() + timedelta(weeks=week)
    row = Row(
        dataset=dataset,
        source_file=f"regional-{market}-weekly-{chart_date}.csv",
        line_no=line_no,
        market=market,
    )
    return row.but(
        chart_date=chart_date,
        uri=uri,
        track_name=title,
        artist_names=artists,
        landed_at=START,
    ).but(**fields)


def track(uri, title="Song", artists="Artist", dataset="old", **fields):
    return Row(
        uri=uri, dataset=dataset, track_name=title, artist_names=artists, **fields
    )


def response(
    endpoint, key, payload, *, status=200, minute=0.0, delay=0.0, response_id=None
):
    """Build a response row fetched ``minute`` minutes after ``START`` and landed ``delay`` minutes later."""
    fetched_at = START + timedelta(minutes=minute)
    return {
        "response_id": uuid.uuid4().int >> 66 if response_id is None else response_id,
        endpoint.key: key,
        "status": status,
        endpoint.payload: payload,
        "fetched_at": fetched_at,
        "landed_at": fetched_at + timedelta(minutes=delay),
    }


def search_body(*urls, **fields):
    hits = [
        {"result": {"full_title": "Song by Artist", "url": url, **fields}}
        for url in urls
    ]
    return json.dumps({"response": {"hits": hits}})


def lyrics_page(*texts):
    return "".join(f'<div data-lyrics-container="true">{text}</div>' for text in texts)


def notice_page(text):
    return f'<div class="wide LyricsPlaceholder__Message-1">{text}</div>'


def ids_body(*ids):
    return json.dumps({"results": {"data": [{"id": song_id} for song_id in ids]}})


def text_body(text):
    return json.dumps({"results": {"description": {"text": text}}})


_TITLES = [
    *(
        "Luna",
        "LUNA - En Vivo",
        "Luna (feat. Ñu) [Demo]",
        "Sol (x)- Norte",
        "Sol",
        "Mar (a (b) c)",
        "() Río (b)",
    ),
    *(
        "Nube remix",
        "Nube (remix",
        "Nube~Remix",
        "Cafe\N{COMBINING ACUTE ACCENT}",
        "Café",
        "ΟΔΟΣ",
        "İz",
        "NA",
        "",
        " ",
        None,
        "#1 🌵",
    ),
    *(
        'Dijo "sí", y \\ no',
        "Dos\nlíneas (a\nb)",
        "Uno\r\nDos\r",
        "A\xa0\x1fB\t",
        "￮ alto",
        "Viento Largo del Sur",
    ),
]
_ARTISTS = [
    "Ana",
    "ANA, Beto",
    "Ána & Co",
    "Beto , Ana",
    ", Ana",
    "$!",
    "",
    None,
    "Los Vientos",
]
_TEXTS = [
    None,
    None,
    "",
    " \n",
    "\xa0",
    "la la",
    "la la",
    "uno\r\ndos 🌵",
    values.INSTRUMENTAL,
]
_BROKEN_BODIES = [
    None,
    "",
    "{}",
    "[]",
    "null",
    "<html>",
    '{"response":{"hits":null},"results":{"data":null}}',
]
_PAGES = [
    *(
        lyrics_page("a<br>b"),
        lyrics_page("a <i>b</i>", "c &amp; d"),
        lyrics_page(""),
        lyrics_page("", ""),
    ),
    *(
        lyrics_page("x" + lyrics_page("y<b>z") + "w"),
        "<main><DIV Data-Lyrics-Container=true>open</main>after",
    ),
    *(
        notice_page(values.INSTRUMENTAL),
        notice_page(values.UNRELEASED),
        notice_page("Other"),
        "",
        None,
    ),
    *(
        f"<!-- {lyrics_page('no')} --><script>'{lyrics_page('no')}'</script>",
        "<p>" + lyrics_page("a<br/>b"),
    ),
    "<article>one<article>two</article><div class='ad'>buy</div><div class='ad wide'>no</div>&lt;3",
]
_CSV_LINES = [
    *(
        '1,u1,"Ana, Beto","Dijo ""sí""",L\\,1,-1,1,"5"',
        "2,u2,NA, x ,,,,,",
        '3,"","","",L,1,1,1,1',
        "",
        " ",
    ),
    *(
        '4,u3,a"b,"c"d,L,1,1,1,1',
        '5,"u4,open',
        "6,u5,a,b",
        "7,u6,a,b,L,1,1,1,1,extra",
        "+8,u7,a,b,L,1,1,1,1",
    ),
    *(
        "2147483648,u8,a,b,L,1,1,1,1",
        "-2147483648,u8,a,b,L,007,1,1,9223372036854775807",
        '9,u9,a,b,L,1,1,1,"1,2"',
    ),
    *(
        "1 ,u1,a,b,L,1,1,1,1",
        "٣,u1,a,b,L,1,1,1,1",
        "1,u1,a\rb,Luna,L,1,1,1,1",
        '1,u1,a,b,L,1,1,1,"',
    ),
]


def make_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate a few hundred rows per table with many nulls, empty strings, ties, duplicates and malformed values."""
    rng = random.Random(seed)
    choice = rng.choice
    uris = [None, "", "￮", "🌵", *(f"u{number}" for number in range(90))]
    names_by_uri = {uri: (choice(_TITLES), choice(_ARTISTS)) for uri in uris}

    def add_duplicates(rows):
        return rng.sample(
            rows + rng.choices(rows, k=len(rows) // 8), len(rows) + len(rows) // 8
        )

    def sample_track_keys(count):
        return rng.sample(
            [(dataset, uri) for dataset in ("old", "new") for uri in uris[1:]], count
        ) + [
            ("old", None),
            ("new", None),
            ("spare", "u1"),
        ]

    def make_lyrics_row(dataset, uri):
        source = choice([None, "Genius 2", "RapidApi 1"])
        return track(
            uri,
            choice(_TITLES),
            choice(_ARTISTS),
            dataset,
            search_term=choice([None, "", "x"]),
            lyrics_source=source,
            lyrics=choice(_TEXTS),
        )

    charts = []
    for dataset, weeks in {
        "old": (-60, -9, -2, -1, 0),
        "new": (0, 1, 2, 5),
        "spare": (3,),
    }.items():
        for week, market in (
            (week, market) for week in weeks for market in ("xa", "xb")
        ):
            landed_at = START + timedelta(
                days=choice([1, 9, 9, 40]), hours=choice([0, 23.9])
            )
            for line_no in range(2, 14):
                uri = choice(uris[:50] if dataset == "old" else uris[:85])
                title, artists = (
                    names_by_uri[uri]
                    if rng.random() < 0.9
                    else (choice(_TITLES), choice(_ARTISTS))
                )
                measures = {
                    "rank": choice([None, 0, line_no, line_no - 1]),
                    "streams": choice([None, 0, 7, 2**40]),
                }
                key_fields = {
                    "dataset": dataset,
                    "week": week,
                    "market": market,
                    "line_no": line_no,
                }
                charts.append(
                    chart_line(
                        uri,
                        title,
                        artists,
                        **key_fields,
                        **measures,
                        landed_at=landed_at,
                    )
                )

    catalog = [
        track(uri, *names_by_uri[uri], dataset)
        for dataset, uri in sample_track_keys(110)
    ]
    titles = [values.title(title) for title in _TITLES]
    queries = sorted(
        {*(values.term(row) for row in catalog), *titles, *map(values.title, titles)}
        - {None}
    )
    urls = [f"https://songs.example/{number}-lyrics" for number in range(24)]
    song_ids = ["", *(f"s{number}" for number in range(12))]

    def make_search_hit():
        title = choice(["Luna", "Sol (Remix)", "Mixé", "Viento Largo del Sür", None])
        artists = choice(_ARTISTS)
        song = {
            "id": choice([None, 2**40, *range(40)]),
            "title": title,
            "artist_names": artists,
            "full_title": choice(
                [f"{title} by\xa0{artists}"] * 5
                + ["Luna by\xa0Genius ES", "byéApple", None]
            ),
            "url": choice(
                [
                    *urls,
                    *urls,
                    None,
                    "https://songs.example/emulation-lyrics",
                    "https://songs.example/Lyrics",
                ]
            ),
            "release_date_components": choice(
                [
                    None,
                    {"year": 2020},
                    {
                        "year": choice([0, 1, 2021, 2024]),
                        "month": 2,
                        "day": choice([1, 29]),
                    },
                ]
            ),
        }
        return choice([{"result": song}] * 12 + [{"result": None}, None, 7])

    def maybe_corrupt(body):
        return choice(
            [body] * 24
            + [
                body[:-1],
                body + "}",
                body + " x",
                body.replace('"', "'"),
                choice(_BROKEN_BODIES),
            ]
        )

    payload_specs = [
        (
            queries,
            lambda: maybe_corrupt(
                json.dumps(
                    {
                        "response": {
                            "hits": [make_search_hit() for _ in range(rng.randrange(5))]
                        }
                    }
                )
            ),
        ),
        (urls, lambda: choice(_PAGES)),
        (
            queries,
            lambda: maybe_corrupt(
                ids_body(*rng.choices([None, *song_ids], k=rng.randrange(4)))
            ),
        ),
        (song_ids, lambda: maybe_corrupt(text_body(choice(_TEXTS)))),
    ]
    tables = {}
    for endpoint, (keys, make_payload) in zip(ENDPOINTS, payload_specs):
        request_keys = [key for key in keys for _ in range(choice([0, 1, 1, 1, 2, 4]))]
        request_keys += [keys[1]] * (len(request_keys) // 2)
        tables[endpoint.table] = add_duplicates(
            [
                response(
                    endpoint,
                    key,
                    make_payload(),
                    status=choice([200] * 12 + [429, 429, 404, None]),
                    minute=choice([-400, -7, 0, 7, 14]) * 1440
                    + choice([-1e-6, 0, 0, 10, 10, 20, 30.000001, 61]),
                    delay=choice([0, 1, 1440, 1440.000001, 40_000]),
                    response_id=response_id,
                )
                for key, response_id in zip(
                    request_keys, rng.sample(range(-5, 1000), len(request_keys))
                )
            ]
        )

    headers = [
        HEADER,
        "\N{BOM}" + HEADER,
        '"rank",track_name,artist_names,uri,mood,peak_rank,a,b,streams',
    ]
    contents = [
        None,
        "",
        "\N{BOM}",
        "\n",
        HEADER,
        "uri,uri,artist_names,track_name\n",
        "URI,artist_names,track_name",
    ]
    contents += [
        choice(["\n", "\r\n"]).join([choice(headers), *rng.choices(_CSV_LINES, k=14)])
        for _ in range(10)
    ]
    files = [
        (
            choice(["old", "new"]),
            f"regional-xa-weekly-{START.date() + timedelta(weeks=week)}.csv",
            content,
        )
        for week, content in enumerate(contents, -11)
    ]
    invalid_file_names = [
        ".hidden",
        "_x",
        "a%20b+c (1).csv",
        "ñ:*?[a].gz",
        "еженедельный чарт по всем регионам за последнюю неделю (копия).csv",
        "x\n/" * 2000,
        "",
        "regional-XA-weekly-2023-01-05.csv",
        "regional-xa-weekly-2023-02-30.csv",
    ]
    files += [("old", name, choice([None, HEADER])) for name in invalid_file_names] + [
        (dataset, files[0][1], "")
        for dataset in ("NEW", "_tmp", "..", "", "%surrogates")
    ]

    return tables | {
        "chart_rows": add_duplicates(charts),
        "chart_files": [
            {
                "dataset": dataset,
                "source_file": name,
                "content": content,
                "landed_at": START + timedelta(hours=rng.randrange(9)),
            }
            for dataset, name, content in files
        ],
        "catalog_tracks": catalog,
        "stored_lyrics": [make_lyrics_row(*key) for key in sample_track_keys(120)],
        "retry_results": [
            make_lyrics_row(*choice(sample_track_keys(30))).but(
                result_id=result_id, finished_at=START
            )
            for result_id in rng.sample(range(-9, 999), 150)
        ],
        "match_reviews": [
            {
                "review_id": review_id,
                "query": choice(queries),
                "url": choice(urls),
                "is_match": choice([True, False, None]),
                "reviewed_at": START + timedelta(days=choice([0, 3, 9])),
            }
            for review_id in range(400)
        ],
        "pages": [
            {"page_id": page_id, "html": html}
            for page_id, html in enumerate(_PAGES * 2)
        ],
        "provider_replies": [
            {
                "reply_id": rng.getrandbits(60),
                "kind": endpoint.kind,
                "request_key": key,
                "status": choice([200] * 8 + [429, 429, 500, 502, 503, 403, None]),
                "payload": make_payload(),
                "retry_after": choice([None, None, -1, 0, 900]),
            }
            for endpoint, (keys, make_payload) in zip(ENDPOINTS, payload_specs)
            for key in keys
            for _ in range(choice([0, 1, 2, 3, 7]))
        ],
    }

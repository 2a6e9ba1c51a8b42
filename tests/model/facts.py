"""In-memory input tables and intermediate results shared by the reference queries."""

from __future__ import annotations

import re
from collections import defaultdict
from datetime import date
from functools import cache, cached_property

import pyarrow.parquet as pq

from tests.model import values

KINDS = {
    "search": ("search_responses", "query", "body"),
    "page": ("page_responses", "url", "html"),
    "fallback_search": ("fallback_search", "query", "body"),
    "fallback_text": ("fallback_text", "song_id", "body"),
}
NUMBER_BITS = {
    "rank": 32,
    "peak_rank": 32,
    "previous_rank": 32,
    "weeks_on_chart": 32,
    "streams": 64,
}
TEXT_FIELDS = ("uri", "artist_names", "track_name", "source")
STORE_VALUE_COLUMNS = (
    "artist_names",
    "track_name",
    "search_term",
    "lyrics_source",
    "lyrics",
)


class Row(dict):
    """A dict with attribute access that returns None for missing fields."""

    __getattr__ = dict.get

    def but(self, **changes):
        return Row(self, **changes)


EMPTY_ROW = Row()


def group(rows, *key_columns):
    groups = defaultdict(list)
    for row in rows:
        groups[
            (
                row.get(key_columns[0])
                if len(key_columns) == 1
                else tuple(map(row.get, key_columns))
            )
        ].append(row)
    return dict(groups)


def first_by_key(rows, *key_columns):
    return {key: group_rows[0] for key, group_rows in group(rows, *key_columns).items()}


def non_null_values(rows, column):
    return [row[column] for row in rows if row.get(column) is not None]


def fetch_order(response):
    return response.fetched_at, response.response_id


def newest(lines):
    sorted_lines = sorted(lines, key=lambda line: (line.dataset, line.line_no))
    return max(sorted_lines, key=lambda line: (line.chart_date, line.source_file))


def with_term(row):
    return row.but(search_term=values.term(row))


def merge_non_null(stored, update):
    return stored.but(
        **{
            column: update[column]
            for column in STORE_VALUE_COLUMNS
            if update.get(column) is not None
        }
    )


def build_catalogs(lines):
    tracks = {
        key: with_term(newest(rows))
        for key, rows in group(lines, "dataset", "uri").items()
    }
    return [
        track
        for (dataset, uri), track in tracks.items()
        if dataset == "old" or (dataset == "new" and ("old", uri) not in tracks)
    ]


def hits(response):
    """Return the flattened search hits with their verdicts, or None for a failed or malformed response."""
    raw_hits = values.get_nested(values.parse_json(response.body), "response", "hits")
    if response.status != 200 or not isinstance(raw_hits, list):
        return None
    flattened_hits = []
    for index, hit in enumerate(raw_hits):
        result = values.get_nested(hit, "result")
        song = Row(
            result if isinstance(result, dict) else {},
            query=response.query,
            hit_idx=index,
        )
        for part in ("year", "month", "day"):
            song[f"release_{part}"] = values.get_nested(
                song, "release_date_components", part
            )
        flattened_hits.append(
            song.but(verdict=values.verdict(response.query, song.full_title, song.url))
        )
    return flattened_hits


def best_hit(response):
    valid_hits = [hit for hit in hits(response) or [] if hit.verdict == "ok"]
    return (
        valid_hits[0].but(surviving_hits=len(valid_hits)) if valid_hits else EMPTY_ROW
    )


def outcome(response):
    if response.status != 200:
        return "http_error"
    search_hits = hits(response)
    return "bad_body" if search_hits is None else "hits" if search_hits else "no_hits"


def validate_file(file):
    """Return a single reject record for an invalid file, otherwise one record per non-empty data line."""
    name_match = re.fullmatch(
        r"regional-([a-z0-9]+)-weekly-([0-9]{4}-[0-9]{2}-[0-9]{2})\.csv",
        file.source_file,
    )
    try:
        file = file.but(
            market=name_match[1], chart_date=date.fromisoformat(name_match[2])
        )
    except (TypeError, ValueError):
        name_match = None
    header_line, *lines = re.split("\r?\n", file.content or "")
    header = values.parse_csv_line(header_line.removeprefix("\N{BOM}")) or []
    problems = {
        "bad_dataset": file.dataset not in ("old", "new"),
        "bad_name": not name_match,
        "empty": not file.content,
        "bad_header": len(set(header)) < len(header)
        or not set(TEXT_FIELDS[:3]) <= set(header),
    }
    if any(problems.values()):
        return [file.but(line_no=0, reason=next(filter(problems.get, problems)))]
    return [
        file.but(line_no=line_no, **_validate_line(header, line))
        for line_no, line in enumerate(lines, 2)
        if line
    ]


def _validate_line(header, line):
    fields = values.parse_csv_line(line)
    if fields is None or len(fields) != len(header):
        return {"reason": "malformed"}
    record = {
        column: text
        for column, text in zip(header, fields)
        if text and column in (*TEXT_FIELDS, *NUMBER_BITS)
    }
    for column in record.keys() & NUMBER_BITS.keys():
        bound = 2 ** (NUMBER_BITS[column] - 1)
        if (
            not re.fullmatch("-?[0-9]+", record[column])
            or not -bound <= int(record[column]) < bound
        ):
            return {"reason": "bad_number"}
        record[column] = int(record[column])
    return record


class Facts:
    def __init__(self, data_dir):
        self.data_dir = data_dir

    @cache
    def table(self, name):
        return [
            Row(row)
            for row in pq.read_table(f"{self.data_dir}/{name}.parquet").to_pylist()
        ]

    @cached_property
    def lines(self):
        return list(
            first_by_key(
                self.table("chart_rows"), "dataset", "source_file", "line_no"
            ).values()
        )

    @cached_property
    def judged_lines(self):
        return [
            line for file in self.table("chart_files") for line in validate_file(file)
        ]

    @cached_property
    def catalog(self):
        return first_by_key(
            map(with_term, self.table("catalog_tracks")), "dataset", "uri"
        )

    @cached_property
    def store(self):
        return first_by_key(self.table("stored_lyrics"), "dataset", "uri")

    @cached_property
    def text_of_uri(self):
        rows_with_text = [
            row for row in self.store.values() if row.lyrics and row.uri is not None
        ]
        return first_by_key(sorted(rows_with_text, key=lambda row: row.dataset), "uri")

    @cache
    def responses(self, kind):
        """Return the responses in fetch order, deduplicated by ``response_id``."""
        table, key_column, payload_column = KINDS[kind]
        deduped = first_by_key(self.table(table), "response_id").values()
        return sorted(
            (
                row.but(
                    kind=kind, request_key=row[key_column], payload=row[payload_column]
                )
                for row in deduped
            ),
            key=fetch_order,
        )

    @cache
    def fetches(self, kind):
        return group(self.responses(kind), "request_key")

    def current(self, kind, key, before=None):
        responses = [
            row
            for row in self.fetches(kind).get(key, [])
            if before is None or row.fetched_at < before
        ]
        return responses[-1] if responses else EMPTY_ROW

    def currents(self, kind):
        return [fetches[-1] for fetches in self.fetches(kind).values()]

    @cache
    def primary(self, query, before=None):
        hit = best_hit(self.current("search", query, before))
        lyrics = values.page(self.current("page", hit.url, before))[1]
        return hit.but(
            query=query,
            lyrics=lyrics,
            state="TEXT" if lyrics else "EMPTY" if hit else "NONE",
        )

    @cache
    def fallback(self, query):
        def format_status(response):
            return "none" if response.status is None else response.status

        search_response = self.current("fallback_search", query)
        if search_response.status != 200:
            return Row(
                query=query,
                error_case=f"1) Term not found. Status code: {format_status(search_response)}",
            )
        data = values.get_nested(
            values.parse_json(search_response.body), "results", "data"
        )
        song_id = (
            values.get_nested(data[0], "id")
            if isinstance(data, list) and data
            else None
        )
        if song_id is None:
            return Row(query=query, error_case="2) No data for the term passed")
        text_response = self.current("fallback_text", song_id)
        if text_response.status != 200:
            return Row(
                query=query,
                song_id=song_id,
                error_case=f"1) Lyrics not found. Status code: {format_status(text_response)}",
            )
        lyrics = values.get_nested(
            values.parse_json(text_response.body), "results", "description", "text"
        )
        return Row(query=query, song_id=song_id, lyrics=lyrics or None)

    def walk(self, track, use_fallback=True):
        """Simulate a track's lookups under the default policy and return the selected result and requests made."""
        term = values.term(track)
        title = values.title(track.track_name)
        result = self.primary(term).but(lyrics_source="Genius 1")
        requests = [("search", term), ("page", result.url)]
        if result.state != "EMPTY":
            title = values.title(title)
            result = self.primary(title).but(lyrics_source="Genius 2")
            requests += [("search", title), ("page", result.url)]
            use_fallback &= result.state == "NONE"
        for query, source in [
            (term, "RapidApi 1"),
            (title, "RapidApi 2"),
        ] * use_fallback:
            requests += [
                ("fallback_search", query),
                ("fallback_text", self.fallback(query).song_id),
            ]
            if self.fallback(query).lyrics:
                result = self.fallback(query).but(lyrics_source=source)
                break
        return (
            EMPTY_ROW if result.state == "NONE" else result,
            [request for request in requests if request[1] is not None],
        )

    def first_text(self, track):
        queries = list(
            enumerate(
                [values.term(track), values.title(values.title(track.track_name))], 1
            )
        )
        attempts = [
            self.primary(query).but(lyrics_source=f"Genius {n}") for n, query in queries
        ]
        attempts += [
            self.fallback(query).but(lyrics_source=f"RapidApi {n}")
            for n, query in queries
        ]
        return [
            *(a for a in attempts if a.lyrics),
            *(a for a in attempts if a.state == "EMPTY"),
            EMPTY_ROW,
        ][0]

    def enriched(self, track, result=None):
        result = self.walk(track)[0] if result is None else result
        search_term = result.query if result else values.term(track)
        return result.but(
            dataset=track.dataset,
            uri=track.uri,
            track_name=track.track_name,
            search_term=search_term,
        )

    def trace(self, track):
        return [
            track.but(
                step=step,
                kind=kind,
                request_key=key,
                landed=key in self.fetches(kind),
                last_fetched_at=self.current(kind, key).fetched_at,
            )
            for step, (kind, key) in enumerate(self.walk(track)[1], 1)
        ]

    def upserted(self, catalog):
        """Return the store rows after upserting ``catalog``: insert new tracks and retry those missing lyrics."""
        rows = [
            self.enriched(track).but(action="inserted")
            for key, track in catalog.items()
            if key not in self.store
        ]
        for key, stored in self.store.items():
            retry = (
                self.enriched(catalog[key])
                if key in catalog and not stored.lyrics
                else EMPTY_ROW
            )
            existing = stored.but(lyrics=stored.lyrics or None, action="kept")
            rows.append(
                merge_non_null(existing, retry).but(action="recovered")
                if retry.lyrics
                else existing
            )
        return rows


class RefetchedFacts(Facts):
    """Use the same input tables, but resolve lookups only by replaying recorded provider responses with retries."""

    PASSING = (None, 429, 500, 502, 503)

    @cached_property
    def recording(self):
        return group(
            sorted(self.table("provider_replies"), key=lambda row: row.reply_id),
            "kind",
            "request_key",
        )

    def attempts(self, kind, key):
        replies = [*self.recording.get((kind, key), []), *[EMPTY_ROW] * 4][:4]
        return replies[
            : next(
                (
                    n
                    for n, reply in enumerate(replies, 1)
                    if reply.status not in self.PASSING
                ),
                4,
            )
        ]

    def current(self, kind, key, before=None):
        last_attempt = self.attempts(kind, key)[-1]
        return last_attempt.but(
            query=key, body=last_attempt.payload, html=last_attempt.payload
        )

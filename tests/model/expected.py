"""The exact result of each query, under the query's name. Records may carry fields that a query omits."""

from __future__ import annotations

import re
from collections import Counter
from datetime import UTC, date, datetime, time, timedelta
from itertools import count, groupby, pairwise

import pyarrow.parquet as pq

from tests.model import values
from tests.model.facts import (
    KINDS,
    EMPTY_ROW,
    RefetchedFacts,
    Row,
    best_hit,
    build_catalogs,
    group,
    hits,
    merge_non_null,
    newest,
    outcome,
    non_null_values,
    first_by_key,
    with_term,
)


def ingest_chart_files(facts):
    return [line for line in facts.judged_lines if not line.reason]


def chart_file_rejects(facts):
    return [line for line in facts.judged_lines if line.reason]


def merge_chart_downloads(facts):
    loaded = group(facts.lines, "dataset", "source_file")
    fresh = group(ingest_chart_files(facts), "dataset", "source_file")
    for key, lines in (loaded | fresh).items():
        total = sum(non_null_values(lines, "streams"))
        yield lines[0].but(
            action=(
                "kept" if key not in fresh else "replaced" if key in loaded else "added"
            ),
            row_count=len(lines),
            track_count=len(set(non_null_values(lines, "uri"))),
            total_streams=total if -(2**63) <= total < 2**63 else None,
        )


def route_datasets(facts):
    for (dataset, _), rows in group(
        facts.table("chart_rows"), "dataset", "market"
    ).items():
        dates = non_null_values(rows, "chart_date")
        if dataset in ("old", "new"):
            files = len(group(rows, "source_file"))
            yield rows[0].but(
                file_count=files,
                row_count=len(rows),
                first_date=min(dates),
                last_date=max(dates),
            )


def export_charts_newest_first(facts):
    for lines in group(facts.lines, "dataset").values():
        ordered = sorted(
            lines, key=lambda line: (line.source_file, -line.line_no), reverse=True
        )
        yield from (
            line.but(position=position) for position, line in enumerate(ordered, 1)
        )


def chart_file_audit(facts):
    for rows in group(facts.table("chart_rows"), "dataset", "source_file").values():
        lines = list(first_by_key(rows, "line_no").values())
        ranks, uris = non_null_values(lines, "rank"), non_null_values(lines, "uri")
        yield rows[0].but(
            line_count=len(lines),
            repeated_rows=len(rows) - len(lines),
            null_uris=len(lines) - len(uris),
            unnamed_rows=sum(values.term(line) is None for line in lines),
            repeated_uris=sum(times > 1 for times in Counter(uris).values()),
            skipped_ranks=len(set(range(1, max(ranks, default=0) + 1)) - set(ranks)),
            days_to_land=(
                max(non_null_values(lines, "landed_at")).date()
                - max(non_null_values(lines, "chart_date"))
            ).days,
        )


def missing_chart_weeks(facts):
    for market, lines in group(facts.lines, "market").items():
        for before, after in pairwise(sorted(group(lines, "chart_date"))):
            if weeks := len(range(7, (after - before).days, 7)):
                yield Row(
                    market=market,
                    last_before=before,
                    first_after=after,
                    missing_weeks=weeks,
                )


def chart_rank_contradictions(facts):
    weeks = group(facts.lines, "market", "chart_date")
    entries = {
        key: newest(lines)
        for key, lines in group(facts.lines, "market", "chart_date", "uri").items()
    }
    for (market, day, uri), entry in entries.items():
        loaded = entries.get((market, day - timedelta(7), uri), Row(rank=-1)).rank
        if (market, day - timedelta(7)) in weeks and None not in (
            uri,
            loaded,
            entry.previous_rank,
        ):
            if loaded != entry.previous_rank:
                yield entry.but(loaded_rank=loaded)


def build_old_catalog(facts):
    return [track for track in build_catalogs(facts.lines) if track.dataset == "old"]


def build_new_catalog(facts):
    return [track for track in build_catalogs(facts.lines) if track.dataset == "new"]


def catalog_from_chart_files(facts):
    return build_catalogs(ingest_chart_files(facts))


def append_catalog(facts):
    added = [
        track
        for track in build_catalogs(facts.lines)
        if (track.dataset, track.uri) not in facts.catalog
    ]
    return [track.but(appended=False) for track in facts.catalog.values()] + [
        track.but(appended=True) for track in added
    ]


def catalog_csv_round_trip(facts):
    return [
        Row({name: value or None for name, value in track.items()})
        for track in facts.catalog.values()
    ]


def simplify_titles(facts):
    for name in set(non_null_values(facts.lines, "track_name")):
        yield Row(
            track_name=name,
            stem=values.stem(name),
            without_parens=values.remove_spans(values.stem(name), "(", ")"),
            title=values.title(name),
            title_again=values.title(values.title(name)),
        )


def search_terms(facts):
    spellings = first_by_key(facts.lines, "artist_names", "track_name").values()
    return [
        with_term(line).but(main_artist=values.artist(line.artist_names))
        for line in spellings
    ]


def shared_search_terms(facts):
    queries = [
        track.but(
            query_level=level,
            query=query,
            artist=values.lower(values.artist(track.artist_names)),
        )
        for track in facts.catalog.values()
        for level, query in (
            ("term", track.search_term),
            ("title", values.title(values.title(track.track_name))),
        )
        if track.uri is not None and query is not None
    ]
    for rows in group(queries, "query_level", "query").values():
        if len(uris := group(rows, "uri")) > 1:
            yield rows[0].but(
                tracks=len(uris),
                main_artists=len(set(non_null_values(rows, "artist"))),
                first_uri=min(uris),
            )


def catalog_drift(facts):
    latest = {
        uri: newest(lines)
        for uri, lines in group(facts.lines, "uri").items()
        if uri is not None
    }
    for track in facts.catalog.values():
        line = latest.get(track.uri, track)
        if (track.artist_names, track.track_name) != (
            line.artist_names,
            line.track_name,
        ):
            yield track.but(
                stored_artists=track.artist_names,
                stored_title=track.track_name,
                latest_artists=line.artist_names,
                latest_title=line.track_name,
                term_changed=track.search_term != values.term(line),
            )


def _build_validity_periods(rows, time_field, *fields):
    runs = [
        list(run)
        for _, run in groupby(rows, lambda row: [row.get(name) for name in fields])
    ]
    for version, (run, following) in enumerate(pairwise([*runs, [EMPTY_ROW]]), 1):
        yield run[0].but(
            version=version,
            valid_from=run[0][time_field],
            valid_to=following[0].get(time_field),
            responses=len(run),
            weeks_seen=len(run),
        )


def track_name_history(facts):
    named = [
        line
        for line in facts.lines
        if None not in (line.uri, line.artist_names, line.track_name)
    ]
    for lines in group(named, "uri").values():
        weeks = [newest(week) for _, week in sorted(group(lines, "chart_date").items())]
        yield from _build_validity_periods(
            weeks, "chart_date", "artist_names", "track_name"
        )


def track_chart_facts(facts):
    charted = group(facts.lines, "uri")
    for track in facts.catalog.values():
        lines = charted.get(track.uri, [])
        hit = facts.primary(track.search_term)
        weeks = set(non_null_values(lines, "chart_date"))
        try:
            released = date(hit.release_year, hit.release_month, hit.release_day)
        except (TypeError, ValueError):
            released = None
        if track.uri is not None:
            yield track.but(
                first_week=min(weeks, default=None),
                last_week=max(weeks, default=None),
                weeks=len(weeks),
                markets=len(group(lines, "market")),
                best_rank=min(non_null_values(lines, "rank"), default=None),
                total_streams=sum(non_null_values(lines, "streams")),
                release_date=released,
                days_to_chart=(
                    (min(weeks) - released).days if weeks and released else None
                ),
            )


def compact_responses(facts):
    for kind in KINDS:
        for *earlier, last in facts.fetches(kind).values():
            yield last.but(
                payload_length=None if last.payload is None else len(last.payload),
                fetches=len(earlier) + 1,
            )


def search_outcomes(facts):
    return [
        row.but(outcome=outcome(row), hit_count=len(hits(row) or []))
        for row in facts.currents("search")
    ]


def flatten_search_hits(facts):
    return [
        hit for response in facts.currents("search") for hit in hits(response) or []
    ]


def hit_verdicts(facts):
    return [
        hit.but(query_is_remix=values.is_remix_query(hit.query))
        for hit in flatten_search_hits(facts)
    ]


def best_hits(facts):
    return list(filter(None, map(best_hit, facts.currents("search"))))


def song_directory(facts):
    seen = [
        hit.but(at=row.fetched_at)
        for row in facts.responses("search")
        for hit in reversed(hits(row) or [])
    ]
    return [
        rows[-1].but(
            sightings=len(rows),
            queries=len(group(rows, "query")),
            first_seen=rows[0].at,
            last_seen=rows[-1].at,
        )
        for song, rows in group(seen, "id").items()
        if song is not None
    ]


def match_history(facts):
    for fetches in facts.fetches("search").values():
        usable = [
            row.but(url=best_hit(row).url) for row in fetches if hits(row) is not None
        ]
        yield from _build_validity_periods(usable, "fetched_at", "url")


def guard_accuracy(facts):
    judged = first_by_key(flatten_search_hits(facts), "query", "url")
    best = first_by_key(best_hits(facts), "query")
    decided = [
        review for review in facts.table("match_reviews") if review.is_match is not None
    ]
    labelled = []
    for pair, reviews in group(decided, "query", "url").items():
        hit = judged.get(pair, Row(verdict="not_in_response", hit_idx=-1))
        last = max(reviews, key=lambda review: (review.reviewed_at, review.review_id))
        labelled.append(
            last.but(
                verdict=hit.verdict,
                chosen=hit.hit_idx == best.get(pair[0], EMPTY_ROW).hit_idx,
            )
        )
    for rows in group(labelled, "verdict", "chosen").values():
        right = sum(non_null_values(rows, "is_match"))
        yield rows[0].but(
            pairs=len(rows), right_pairs=right, right_share=right / len(rows)
        )


def page_blocks(facts):
    fetched = [row for row in facts.currents("page") if row.status == 200]
    return [
        row.but(block_idx=n, block_text=text)
        for row in fetched
        for n, text in enumerate(values.blocks(row.html))
    ]


def _parse_page_response(response):
    state, lyrics = values.page(response)
    return response.but(page_state=state, lyrics=lyrics)


def page_text(facts):
    return list(map(_parse_page_response, facts.currents("page")))


def page_text_history(facts):
    for fetches in facts.fetches("page").values():
        yield from _build_validity_periods(
            [_parse_page_response(row) for row in fetches if row.status == 200],
            "fetched_at",
            "page_state",
            "lyrics",
        )


def web_page_blocks(facts):
    for page in facts.table("pages"):
        for name, selector in {
            "article": ("article", "", None),
            "div.ad": ("div", "class", "ad"),
        }.items():
            for n, text in enumerate(values.blocks(page.html, *selector)):
                yield page.but(selector=name, block_idx=n, block_text=text)


def primary_lookup(facts):
    return map(facts.primary, facts.fetches("search"))


def fallback_lookup(facts):
    return map(facts.fallback, facts.fetches("fallback_search"))


def provider_text_agreement(facts):
    for query in facts.fetches("search"):
        texts = facts.primary(query).lyrics, facts.fallback(query).lyrics
        if all(texts):
            sung = [
                "" if text == "This song is an instrumental" else text for text in texts
            ]
            one, other = (
                values.words(re.sub(r"\[[^][]*\]", " ", text)) for text in sung
            )
            row = Row(query=query, primary_words=len(one), fallback_words=len(other))
            if one and other:
                yield row.but(agreement=values.jaccard(one, other))
            else:
                yield row.but(not_compared="no_words" if all(sung) else "instrumental")


def later_hits_with_text(facts):
    with_text = {page.url for page in page_text(facts) if page.lyrics}
    passing = [hit for hit in flatten_search_hits(facts) if hit.verdict == "ok"]
    for best, *others in group(passing, "query").values():
        later = next((hit for hit in others if hit.url in with_text), None)
        if later and best.url not in with_text:
            yield later.but(
                best_url=best.url, same_artists=later.artist_names == best.artist_names
            )


def provider_health_daily(facts):
    for kind in KINDS:
        dated = [
            row.but(fetch_date=row.fetched_at.date()) for row in facts.responses(kind)
        ]
        firsts = {fetches[0].response_id for fetches in facts.fetches(kind).values()}
        for rows in group(dated, "fetch_date").values():
            statuses = Counter(
                row.status if row.status in (200, 429, None) else "other"
                for row in rows
            )
            yield rows[0].but(
                responses=len(rows),
                ok=statuses[200],
                throttled=statuses[429],
                no_answer=statuses[None],
                other_errors=statuses["other"],
                refetches=sum(row.response_id not in firsts for row in rows),
                ok_share=statuses[200] / len(rows),
            )


def enrich_catalog(facts):
    return list(map(facts.enriched, facts.catalog.values()))


def enrich_catalog_primary_only(facts):
    return [
        facts.enriched(track, facts.walk(track, use_fallback=False)[0])
        for track in facts.catalog.values()
    ]


def enrich_catalog_first_text(facts):
    return [
        facts.enriched(track, facts.first_text(track))
        for track in facts.catalog.values()
    ]


def charts_to_lyrics(facts):
    return map(facts.enriched, build_catalogs(facts.lines))


def source_cascade(facts):
    return [
        row.but(requires_callback=None if row.lyrics_source else True)
        for row in enrich_catalog(facts)
    ]


def track_attempts(facts):
    for track in facts.catalog.values():
        for attempt, query in enumerate(
            [track.search_term, values.title(values.title(track.track_name))], 1
        ):
            response = facts.current("search", query)
            yield track.but(
                **facts.primary(query),
                attempt=attempt,
                landed=bool(response),
                status=response.status,
            )


def fallback_by_track(facts):
    for track in facts.catalog.values():
        for attempt, query in enumerate(
            [track.search_term, values.title(track.track_name)], 1
        ):
            if lyrics := facts.fallback(query).lyrics:
                yield track.but(
                    search_term=query,
                    lyrics_source=f"RapidApi {attempt}",
                    lyrics=lyrics,
                )
                break


def unresolved_terms(facts):
    misses = [row for row in source_cascade(facts) if row.requires_callback]
    return [
        rows[0].but(tracks=len(rows)) for rows in group(misses, "search_term").values()
    ]


def cascade_matrix(facts):
    states = []
    for track in facts.catalog.values():
        term = track.search_term
        title = values.title(values.title(track.track_name))
        states.append(
            Row(
                term_state=facts.primary(term).state,
                title_state=facts.primary(title).state,
                fallback_state=(
                    "term"
                    if facts.fallback(term).lyrics
                    else "title" if facts.fallback(title).lyrics else "none"
                ),
                default=facts.enriched(track).lyrics,
                first=facts.first_text(track).lyrics,
            )
        )
    for rows in group(states, "term_state", "title_state", "fallback_state").values():
        yield rows[0].but(
            tracks=len(rows),
            text_default=len(non_null_values(rows, "default")),
            text_first=len(non_null_values(rows, "first")),
        )


def cascade_policy_diff(facts):
    for default, first in zip(enrich_catalog(facts), enrich_catalog_first_text(facts)):
        if default.lyrics != first.lyrics:
            effect = (
                "gained"
                if not default.lyrics
                else "lost" if not first.lyrics else "replaced"
            )
            yield default.but(
                effect=effect,
                default_source=default.lyrics_source,
                first_text_source=first.lyrics_source,
            )


def suspect_matches(facts):
    for track in facts.catalog.values():
        row = facts.enriched(track)
        artist = values.artist(track.artist_names)
        if None not in (artist, row.artist_names) and values.alphanumeric(
            artist
        ) not in values.alphanumeric(row.artist_names):
            yield row.but(
                main_artist=artist,
                hit_artists=row.artist_names,
                has_text=bool(row.lyrics),
            )


def lyrics_known_at_chart_week(facts):
    for key, line in first_by_key(
        map(with_term, facts.lines), "chart_date", "uri", "search_term"
    ).items():
        if None not in key:
            known = facts.primary(
                line.search_term,
                datetime.combine(line.chart_date + timedelta(7), time(), UTC),
            )
            yield line.but(state=known.state, url=known.url)


def pending_tracks(facts):
    return [
        track
        for key, track in facts.catalog.items()
        if key in facts.store and not facts.store[key].lyrics
    ]


def backfill_with_new_tracks(facts):
    return facts.upserted(facts.catalog)


def backfill_lyrics(facts):
    return [
        row.but(recovered=row.action == "recovered")
        for row in facts.upserted(facts.catalog)
        if row.action != "inserted"
    ]


def close_chart_year(facts):
    def by_uri(table, dataset):
        return {row.uri: row for row in facts.table(table) if row.dataset == dataset}

    loaded = {
        (line.dataset, line.source_file, line.line_no): line
        for line in facts.table("chart_rows")
    }.values()
    renewed = {line.source_file for line in loaded if line.dataset == "new"}
    lines = group(
        [
            line
            for line in loaded
            if line.dataset == ("new" if line.source_file in renewed else "old")
        ],
        "uri",
    )
    catalog = by_uri("catalog_tracks", "new") | by_uri("catalog_tracks", "old")
    store = by_uri("stored_lyrics", "old")
    for uri, row in by_uri("stored_lyrics", "new").items():
        if uri not in store or (row.lyrics and not store[uri].lyrics):
            store[uri] = row

    def closed(uri):
        own = lines.get(uri, [])
        track = catalog.get(uri, EMPTY_ROW)
        stored = store.get(uri, EMPTY_ROW)
        newest = max(
            own,
            key=lambda line: (line.chart_date, line.source_file, -line.line_no),
            default=None,
        )
        return stored.but(
            uri=uri,
            chart_lines=len(own),
            baseline_term=with_term(newest).search_term if own else None,
            catalog_from=track.dataset,
            catalog_artists=track.artist_names,
            catalog_title=track.track_name,
            store_from=stored.dataset,
        )

    return [closed(uri) for uri in {*lines, *catalog, *store}]


def refetch_missing_lyrics(facts):
    fresh = RefetchedFacts(facts.data_dir)
    needed = {
        (track.dataset, track.uri): set(fresh.walk(track)[1])
        for track in pending_tracks(facts)
    }
    for row in backfill_lyrics(fresh):
        statuses = [
            fresh.current(*request).status
            for request in needed.get((row.dataset, row.uri), ())
        ]
        yield row.but(
            requests=len(statuses),
            given_up=sum(status in fresh.PASSING for status in statuses),
        )


def weekly_refresh(facts):
    grown = first_by_key(append_catalog(facts), "dataset", "uri")
    return [
        row.but(
            newly_cataloged=bool(grown.get((row.dataset, row.uri), EMPTY_ROW).appended)
        )
        for row in facts.upserted(grown)
    ]


def _first_per_track(results):
    return first_by_key(
        sorted(results, key=lambda result: result.result_id), "dataset", "uri"
    )


def first_retry_results(facts):
    return [
        result
        for result in _first_per_track(facts.table("retry_results")).values()
        if result.lyrics
    ]


def merge_retry_results(facts):
    updates = _first_per_track(first_retry_results(facts))
    return [
        merge_non_null(row, updates.get(key, EMPTY_ROW)).but(updated=key in updates)
        for key, row in facts.store.items()
    ]


def publish_lyrics_snapshot(facts):
    return [row for row in facts.store.values() if row.lyrics]


def run_counts(facts):
    counted = {
        "unique_tracks": list(first_by_key(facts.lines, "dataset", "uri").values()),
        "appended": [row for row in append_catalog(facts) if row.appended],
        "written": list(facts.store.values()),
        "already_filled": publish_lyrics_snapshot(facts),
        "pending": pending_tracks(facts),
        "recovered": [row for row in backfill_lyrics(facts) if row.recovered],
        "not_stored": [
            track for key, track in facts.catalog.items() if key not in facts.store
        ],
    }
    for dataset in ("old", "new"):
        yield Row(
            {
                name: sum(row.dataset == dataset for row in rows)
                for name, rows in counted.items()
            },
            dataset=dataset,
        )


def backfill_priority(facts):
    streams = {
        uri: sum(non_null_values(lines, "streams"))
        for uri, lines in group(facts.lines, "uri").items()
    }
    weighed = [
        track.but(total_streams=streams.get(track.uri, 0))
        for track in pending_tracks(facts)
        if track.uri is not None
    ]
    for tracks in group(weighed, "dataset").values():
        ranked = sorted(tracks, key=lambda track: (-track.total_streams, track.uri))
        yield from (
            track.but(priority=priority)
            for priority, track in enumerate(ranked[:100], 1)
        )


def profile_stored_tables(facts):
    types = {
        "string": "string",
        "int32": "int",
        "int64": "bigint",
        "date32[day]": "date",
        "timestamp[us, tz=UTC]": "timestamp",
    }
    for table in ("catalog_tracks", "stored_lyrics", "chart_rows"):
        schema = pq.read_schema(f"{facts.data_dir}/{table}.parquet")
        rows = facts.table(table)
        for position, column in enumerate(schema):
            yield Row(
                table_name=table,
                column_name=column.name,
                position=position,
                data_type=types[str(column.type)],
                non_null=len(non_null_values(rows, column.name)),
                row_count=len(rows),
                column_count=len(schema),
            )


def preview_stored_tables(facts):
    for table in ("catalog_tracks", "stored_lyrics"):
        for rows in group(facts.table(table), "dataset").values():
            ordered = sorted(rows, key=lambda row: (row.uri is not None, row.uri))
            yield from (
                row.but(table_name=table, position=position)
                for position, row in enumerate(ordered[:15], 1)
            )


def store_integrity(facts):
    charted = group(facts.lines, "uri")
    listed = group(facts.catalog.values(), "uri")
    problems = {
        "not_enriched": facts.catalog.keys() - facts.store.keys(),
        "in_both_catalogs": [
            key
            for key in facts.catalog
            if key[0] == "new" and ("old", key[1]) in facts.catalog
        ],
        "never_charted": [key for key in facts.catalog if key[1] not in charted],
        "no_term": [
            key for key, track in facts.catalog.items() if track.search_term is None
        ],
        "orphan_lyrics": facts.store.keys() - facts.catalog.keys(),
        "not_cataloged": [
            key for key in group(facts.lines, "dataset", "uri") if key[1] not in listed
        ],
    }
    return [
        Row(dataset=dataset, uri=uri, problem=problem)
        for problem, keys in problems.items()
        for dataset, uri in keys
    ]


def lyrics_shared_across_artists(facts):
    usable = [
        row.but(
            main_artist=values.lower(
                values.artist(facts.catalog.get(key, EMPTY_ROW).artist_names)
            )
        )
        for key, row in facts.store.items()
        if row.uri is not None
        and (row.lyrics or "").strip(" \t\n\r\f\v")
        and row.lyrics != values.INSTRUMENTAL
    ]
    for rows in group(
        [row for row in usable if row.main_artist is not None], "lyrics"
    ).values():
        if (artists := len(group(rows, "main_artist"))) > 1:
            least = min(non_null_values(rows, "uri"))
            yield from (
                row.but(group_uri=least, group_rows=len(rows), group_artists=artists)
                for row in rows
            )


def export_charts_with_lyrics(facts):
    for line in facts.lines:
        stored = facts.text_of_uri.get(line.uri, EMPTY_ROW)
        yield line.but(lyrics_source=stored.lyrics_source, lyrics=stored.lyrics)


def weekly_lyrics_coverage(facts):
    for lines in group(facts.lines, "market", "chart_date").values():
        covered = [line for line in lines if line.uri in facts.text_of_uri]
        missing = [line for line in lines if line.uri not in facts.text_of_uri]
        total = sum(non_null_values(lines, "streams"))
        with_text = sum(non_null_values(covered, "streams"))
        yield lines[0].but(
            entries=len(lines),
            entries_with_text=len(covered),
            total_streams=total,
            streams_with_text=with_text,
            stream_share=with_text / total if total else None,
            best_missing_rank=min(non_null_values(missing, "rank"), default=None),
        )


def artist_lyrics_coverage(facts):
    credited = [
        line.but(main_artist=values.lower(values.artist(line.artist_names)))
        for line in facts.lines
        if line.uri is not None
    ]
    for lines in group(credited, "main_artist").values():
        uris = group(lines, "uri").keys()
        yield lines[0].but(
            entries=len(lines),
            tracks=len(uris),
            tracks_with_text=len(uris & facts.text_of_uri.keys()),
            total_streams=sum(non_null_values(lines, "streams")),
            missing_streams=sum(
                line.streams or 0 for line in lines if line.uri not in facts.text_of_uri
            ),
        )


def request_trace(facts):
    return [
        request for track in facts.catalog.values() for request in facts.trace(track)
    ]


def _pending_requests(traces, is_open):
    firsts = [next(filter(is_open, trace), None) for trace in traces]
    return [
        rows[0].but(tracks=len(rows))
        for rows in group(filter(None, firsts), "kind", "request_key").values()
    ]


def request_worklist(facts):
    return _pending_requests(
        map(facts.trace, facts.catalog.values()), lambda request: not request.landed
    )


def retry_worklist(facts):
    cutoffs = [
        row.fetched_at - timedelta(365) for row in facts.responses("search")[-1:]
    ]

    def is_open(request):
        return not request.landed or any(
            request.last_fetched_at < cutoff for cutoff in cutoffs
        )

    awaited = _pending_requests(map(facts.trace, pending_tracks(facts)), is_open)
    return [
        request.but(reason="stale" if request.landed else "missing")
        for request in awaited
    ]


def fetch_rounds(facts):
    traces, asked = list(map(facts.trace, facts.catalog.values())), {}
    for number in count(1):
        wanted = _pending_requests(
            traces, lambda request: (request.kind, request.request_key) not in asked
        )
        if not wanted:
            return asked.values()
        asked |= first_by_key(
            [request.but(round_no=number) for request in wanted], "kind", "request_key"
        )


def request_budget(facts):
    for kind, rows in group(request_trace(facts), "kind").items():
        keys = group(rows, "request_key")
        busiest = min(keys, key=lambda key: (-len(keys[key]), key))
        yield Row(
            kind=kind,
            requests=len(rows),
            distinct_requests=len(keys),
            missing_requests=sum(not calls[0].landed for calls in keys.values()),
            busiest_key=busiest,
            busiest_requests=len(keys[busiest]),
            saved_share=1 - len(keys) / len(rows),
        )


def song_clusters(facts):
    links = {uri: set() for uri in non_null_values(facts.lines, "uri")}
    for line in map(with_term, facts.lines):
        if line.uri is not None:
            links[line.uri] |= {
                line.search_term,
                facts.primary(line.search_term).id,
            } - {None}
    clusters = []
    for uri, own in links.items():
        touched = [cluster for cluster in clusters if cluster[1] & own]
        clusters = [cluster for cluster in clusters if not cluster[1] & own]
        clusters.append(
            ({uri}.union(*(c[0] for c in touched)), own.union(*(c[1] for c in touched)))
        )
    return [
        Row(uri=uri, cluster_uri=min(uris), cluster_size=len(uris))
        for uris, _ in clusters
        for uri in uris
    ]


def lyrics_from_sibling_tracks(facts):
    clusters = first_by_key(song_clusters(facts), "uri")
    clustered = [
        row.but(**clusters[row.uri])
        for row in facts.store.values()
        if row.uri in clusters
    ]
    for rows in group(clustered, "cluster_uri").values():
        offers = [
            (-len(same), min(non_null_values(same, "uri")), text)
            for text, same in group(rows, "lyrics").items()
            if text and text.strip()
        ]
        if offers:
            votes, donor, text = min(offers)
            yield from (
                row.but(donor_uri=donor, votes=-votes, lyrics=text)
                for row in rows
                if not row.lyrics
            )


def stream_chart_files(facts):
    judged = group(facts.judged_lines, "dataset", "source_file")
    for file in facts.table("chart_files"):
        lines = judged.get((file.dataset, file.source_file), [])
        yield file.but(
            file_reason=next(
                (line.reason for line in lines if line.line_no == 0), None
            ),
            loaded_rows=sum(not line.reason for line in lines),
            rejected_lines=sum(bool(line.reason and line.line_no) for line in lines),
        )


def stream_catalog(facts):
    tracks = group(facts.lines, "dataset", "uri")
    for (dataset, uri), lines in tracks.items():
        if dataset == "new" and ("old", uri) not in tracks:
            added_at, first = min(group(lines, "landed_at").items())
            yield with_term(newest(first)).but(added_at=added_at)


def stream_best_hits(facts):
    return [response.but(**best_hit(response)) for response in facts.currents("search")]


def stream_page_text(facts):
    for fetches in facts.fetches("page").values():
        pages = list(map(_parse_page_response, fetches))
        text = [EMPTY_ROW, *(page for page in pages if page.lyrics)][-1]
        yield pages[-1].but(last_lyrics=text.lyrics, text_fetched_at=text.fetched_at)


def stream_enrichment(facts):
    return enrich_catalog(facts)


def stream_retry_merge(facts):
    texts = _first_per_track(
        result for result in facts.table("retry_results") if result.lyrics
    )
    for key, row in facts.store.items():
        result = EMPTY_ROW if row.lyrics else texts.get(key, EMPTY_ROW)
        yield merge_non_null(row.but(lyrics=row.lyrics or None), result).but(
            result_id=result.result_id
        )


def stream_provider_errors(facts):
    hourly = [
        row.but(window_start=row.fetched_at.replace(minute=0, second=0, microsecond=0))
        for row in facts.responses("search")
    ]
    for rows in group(hourly, "window_start").values():
        counts = Counter(
            "late" if row.landed_at - row.fetched_at > timedelta(1) else outcome(row)
            for row in rows
        )
        yield rows[0].but(
            http_errors=counts["http_error"],
            bad_bodies=counts["bad_body"],
            no_hits=counts["no_hits"],
            with_hits=counts["hits"],
            late=counts["late"],
        )


def stream_throttle_episodes(facts):
    for kind in KINDS:
        episodes = []
        for at in (
            row.fetched_at for row in facts.responses(kind) if row.status == 429
        ):
            if not episodes or at - episodes[-1][-1] > timedelta(minutes=10):
                episodes.append([])
            episodes[-1].append(at)
        yield from (
            Row(
                kind=kind, started_at=times[0], ended_at=times[-1], throttled=len(times)
            )
            for times in episodes
        )


def stream_search_to_page(facts):
    for search in facts.responses("search"):
        if hit := best_hit(search):
            fetches = facts.fetches("page").get(hit.url, [])
            timely = [
                row
                for row in fetches
                if timedelta()
                <= row.fetched_at - search.fetched_at
                <= timedelta(minutes=10)
            ]
            page = [*timely, EMPTY_ROW][0]
            yield hit.but(
                search_id=search.response_id,
                page_id=page.response_id,
                page_status=page.status,
            )

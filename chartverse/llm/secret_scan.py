"""Incrementally scan all text versions for credentials, processing each distinct text once per rule.

A blob is identified by the SHA-256 of its text. The ledger records which rule versions have scanned each blob, and
their findings. A run scans only the (blob, rule version) pairs missing from the ledger, then joins the findings back
to every path that references the blob. The ledger stores offsets, never the secrets themselves.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    element_at,
    expr,
    flatten,
    inline,
    length,
    lit,
    sort_array,
    struct,
    transform,
)
from pyspark.sql.types import StructType

from chartverse.llm.arrays import binary_buffers, sizes_to_offsets
from chartverse.llm.frames import (
    with_batch_column,
    map_texts,
    settle,
    text_digest,
    unnest_rows,
    nest_rows,
)
from chartverse.llm.key_formats import (
    encoded_key,
    json_web_key,
    pem_key,
    putty_key,
    xml_key,
)
from chartverse.operators.keyed import (
    first_per_key,
    sparse_lookup_join,
    split_by_approx_membership,
)
from chartverse.sources.snapshots import AppendTable

LEDGER_SCHEMA = "blob binary, rules array<long>, findings array<struct<rule: long, start: int, end: int>>"
FINDINGS_TYPE = pa.list_(
    pa.struct({"rule": pa.int64(), "start": pa.int32(), "end": pa.int32()})
)

# Sentinel bytes that delimit matches. They never occur in valid UTF-8.
MATCH_START, MATCH_END, VALUE_END = b"\xfd\xfe\xff"


@dataclass(frozen=True)
class Rule:
    """Detection rule for one kind of secret. Patterns use RE2, so no input can cause catastrophic backtracking.

    Matches are leftmost and non-overlapping. A match is dropped if its ``value_group`` has fewer than ``min_length``
    characters; otherwise the whole match is reported as a finding.
    """

    kind: str
    pattern: str
    min_length: int = 1
    value_group: int = 0

    @property
    def version(self) -> int:
        """A hash of the rule definition, so that any change to the rule triggers a rescan."""
        definition = repr((self.kind, self.pattern, self.min_length, self.value_group))
        return int.from_bytes(
            hashlib.sha256(definition.encode()).digest()[:8], signed=True
        )

    def spans(self, texts: pa.Array) -> np.ndarray:
        """Return a (text index, start, end) row for each finding, with offsets in code points.

        Arrow does not expose match offsets, so a regex replace wraps each match in sentinels and appends its value.
        """
        replacement = b"%c\\0%c\\%d%c" % (
            MATCH_START,
            MATCH_END,
            self.value_group,
            VALUE_END,
        )
        marked = np.frombuffer(
            binary_buffers(
                pc.replace_substring_regex(texts, self.pattern, replacement)
            )[1],
            np.uint8,
        )
        lead_bytes = marked[marked >> 6 != 0b10]
        starts, ends, value_ends = (
            np.flatnonzero(lead_bytes >= MATCH_START).reshape(-1, 3).T
        )
        positions = starts - sizes_to_offsets(value_ends - ends + 2)[:-1]
        text_offsets = sizes_to_offsets(pc.utf8_length(texts).to_numpy())
        rows = np.searchsorted(text_offsets, positions, side="right") - 1
        positions -= text_offsets[rows]
        return np.column_stack([rows, positions, positions + ends - starts - 1])[
            value_ends - ends > self.min_length
        ]


def _ascii_case_insensitive(pattern: str) -> str:
    """Make a pattern case-insensitive. Unlike RE2's own flag, this never folds non-ASCII letters to ASCII ones."""
    return "".join(
        f"[{char}{char.upper()}]" if char.isalpha() else char for char in pattern
    )


# Assignments to credential-like names, cloud access key ids and long hexadecimal strings.
BASE_RULES = (
    Rule(
        "assign",
        _ascii_case_insensitive("(password|passwd|secret|token|api_?key)")
        + r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=6,
        value_group=2,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)

# Credentials identifiable by their publicly documented formats.
FORMAT_RULES = (
    Rule("private_key", pem_key()),
    Rule("encoded_key", encoded_key()),
    Rule("putty_key", putty_key()),
    Rule("json_web_key", json_web_key()),
    Rule("xml_key", xml_key()),
    Rule("age_key", r"AGE-SECRET-KEY-1[0-9A-Z]{16,}"),
    Rule("github", r"\bgh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("jwt", r"\beyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    Rule("url_password", r"://[^\s:/@]+:[^\s/@]{4,}@"),
)

DEFAULT_RULES = (*BASE_RULES, *FORMAT_RULES)


class SecretLedger:
    """Ledger of completed scans, stored at ``path``. An interrupted run commits nothing. Assumes a single writer."""

    def __init__(
        self, spark: SparkSession, path: str, rules: Sequence[Rule] = DEFAULT_RULES
    ):
        if not rules:
            raise ValueError("a secret scan needs at least one rule")
        self.rules = tuple(dict.fromkeys(rules))
        self.table = AppendTable(spark, path).create(StructType.fromDDL(LEDGER_SCHEMA))

    def scan(self, docs: DataFrame) -> DataFrame:
        """Replace each row's ``text`` with its ``blob`` digest and ``secrets``. The other columns act as its path.

        ``secrets`` lists ``(kind, start, end)`` with zero-based, end-exclusive code point offsets, sorted by start and
        then by rule order. Every row is returned, including duplicates and rows with nulls. Input columns named
        ``blob`` or ``secrets`` are overwritten.
        """
        manifest = settle(
            docs.withColumn("blob", _blob_digest()).drop("text"), "manifest"
        )
        self._catch_up(docs, manifest)
        return unnest_rows(
            self._with_secrets(nest_rows(manifest, "blob")), secrets=col("secrets")
        )

    def redact(
        self,
        docs: DataFrame,
        mask: str = "[REDACTED]",
        length_column: str | None = None,
    ) -> DataFrame:
        """Replace each group of overlapping secrets with ``mask``, and set ``length_column`` to the new text length.

        Rows without secrets, including those with null text, are unchanged. No columns are added, so
        ``length_column`` is ignored if it is not in the input.
        """
        self._catch_up(docs, docs.select(_blob_digest()))
        scanned = self._with_secrets(nest_rows(docs, _blob_digest()))
        # Only texts that contain secrets are sent to the Python workers.
        to_redact = scanned.withColumn(
            "text", expr("IF(size(secrets) > 0, row.text, NULL)")
        )
        masked = with_batch_column(
            to_redact, "masked", "string", partial(_mask_spans, mask=mask), "secrets"
        )
        updates = {"text": coalesce("masked", "row.text")}
        if length_column in docs.columns:
            updates[length_column] = coalesce(
                length("masked"), col("row")[length_column]
            )
        return unnest_rows(masked, **updates)

    def missing_rules(self, blobs: DataFrame) -> DataFrame:
        """Return each distinct ``blob`` with its row count (``copies``) and pending rule versions (``rules``)."""
        applied_rules = (
            self.table.read()
            .groupBy("blob")
            .agg(flatten(collect_list("rules")).alias("seen"))
        )
        missing = array_except(self._versions(), coalesce("seen", array())).alias(
            "rules"
        )
        blob_counts = blobs.groupBy("blob").agg(count("*").alias("copies"))
        return blob_counts.join(applied_rules, "blob", "left").select(
            "blob", "copies", missing
        )

    def _catch_up(self, docs: DataFrame, blobs: DataFrame) -> None:
        pending_rules = settle(self.missing_rules(blobs), "missing-rules")
        if not pending_rules.filter("size(rules) > 0").isEmpty():
            to_scan = _pending_texts(docs.select(_blob_digest(), "text"), pending_rules)
            scan_results = map_texts(
                to_scan, partial(_scan_blobs, rules=self.rules), LEDGER_SCHEMA
            )
            self.table.append(scan_results, self.table.last_batch() + 1)

    def _with_secrets(self, df: DataFrame) -> DataFrame:
        kinds = lit([rule.kind for rule in self.rules])

        def resolve_kind(finding: Column) -> Column:
            kind = element_at(kinds, finding.rank.cast("int"))
            return struct(
                kind.alias("kind"),
                finding.start.alias("start"),
                finding.end.alias("end"),
            )

        secrets = (
            self.table.read()
            .select("blob", inline("findings"))
            .withColumn("rank", array_position(self._versions(), col("rule")))
            .filter("rank > 0")
            .groupBy("blob")
            .agg(
                sort_array(collect_list(struct("start", "rank", "end"))).alias(
                    "secrets"
                )
            )
            .withColumn("secrets", transform("secrets", resolve_kind))
        )
        joined = sparse_lookup_join(
            df, settle(secrets, "secrets"), ["blob"], "256 + 64 * size(secrets)"
        )
        return joined.withColumn("secrets", coalesce("secrets", array()))

    def _versions(self) -> Column:
        return array(*(lit(rule.version).cast("long") for rule in self.rules))


def _blob_digest() -> Column:
    return text_digest().alias("blob")


def _pending_texts(texts: DataFrame, pending_rules: DataFrame) -> DataFrame:
    """Return one text per blob that still needs scanning, along with its pending ``rules``.

    Most blobs have the same pending rules: all on the first run, none on a rerun, one after a rule changes. These are
    handled without a shuffle. Only blobs that may have other pending rules or need deduplication are shuffled.
    """
    common_rules = (
        pending_rules.groupBy("rules")
        .count()
        .orderBy(desc("count"), "rules")
        .first()
        .rules
    )
    common_rules_col = lit(common_rules).cast("array<long>")
    shuffle_blobs = pending_rules.filter(
        (col("rules") != common_rules_col) | expr("copies > 1 AND size(rules) > 0")
    )
    to_shuffle, unshuffled = split_by_approx_membership(
        texts, shuffle_blobs.select("blob"), "blob"
    )
    to_scan = first_per_key(to_shuffle, ["blob"], ["blob"]).join(
        pending_rules.filter("size(rules) > 0").drop("copies"), "blob"
    )
    return (
        to_scan.unionByName(unshuffled.withColumn("rules", common_rules_col))
        if common_rules
        else to_scan
    )


def _scan_blobs(batch: pa.RecordBatch, rules: Sequence[Rule]) -> pa.Table:
    """Scan each blob with its pending rules. Spans are extracted only from the few texts that match a rule."""
    findings: list[list[tuple[int, int, int]]] = [[] for _ in range(len(batch))]
    parent_indices = batch["rules"].value_parent_indices()
    pending_versions = batch["rules"].flatten()
    for rule in rules:
        version = rule.version
        rows = parent_indices.filter(pc.equal(pending_versions, version))
        rows = rows.filter(
            pc.match_substring_regex(batch["text"].take(rows), rule.pattern)
        ).to_numpy()
        for text_index, start, end in rule.spans(batch["text"].take(rows)).tolist():
            findings[rows[text_index]].append((version, start, end))
    return pa.table(
        [batch["blob"], batch["rules"], pa.array(findings, FINDINGS_TYPE)],
        ["blob", "rules", "findings"],
    )


def _mask_spans(texts: pa.Array, secrets: pa.Array, mask: str) -> pa.Array:
    def mask_text(text: str, spans: list[dict]) -> str | None:
        segments, cursor = [], 0
        for span in spans:
            if span["start"] >= cursor:
                segments.append(text[cursor : span["start"]])
            cursor = max(cursor, span["end"])
        return mask.join([*segments, text[cursor:]]) if spans else None

    return pa.array(
        list(map(mask_text, texts.to_pylist(), secrets.to_pylist())), pa.string()
    )

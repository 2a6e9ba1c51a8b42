"""From raw documents to token ids: filter by language, deduplicate, decontaminate, redact secrets, tokenise.

Run it as ``spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR``. Each stage reads the previous stage's output. All
stages except the last preserve the input schema and require only the ``doc_id`` and ``text`` columns. Empty input
produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from chartverse.llm.decontamination import drop_contaminated
from chartverse.llm.language import (
    LanguageModel,
    fit_languages,
    filter_by_language_confidence,
)
from chartverse.llm.piece_model import load_piece_model
from chartverse.llm.pieces import tokenize_and_verify
from chartverse.llm.secret_scan import SecretLedger
from chartverse.llm.simhash import drop_near_duplicates
from chartverse.llm.stages import run_stages
from chartverse.llm.tables import piece_model_path, read_documents, read_table
from chartverse.operators.frames import spread
from chartverse.scratch import scratch_path
from chartverse.session import build_session


def filter_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Drop documents whose text is null, contains no letters or is mostly in a language unknown to the model.

    Documents that mix known languages, e.g. in quotations, are kept. The model is loaded from ``model_dir`` if given,
    otherwise trained on the labelled rows of the ``documents`` table; labels in ``docs`` are ignored. If the model has
    no languages, every document that contains a letter is kept.
    """
    model = (
        LanguageModel.load(spark, model_dir)
        if model_dir
        else fit_languages(read_documents(spark, sf_dir))
    )
    if not model.languages:
        return docs.filter(docs["text"].rlike(r"\pL"))
    return filter_by_language_confidence(spread(docs), model, min_score=0)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate rows and exact or near-duplicate texts, keeping the row with the lowest id in each group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain ten consecutive words of a benchmark item, or the whole of a shorter item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"), window=10)


def redact_secrets(
    spark: SparkSession, docs: DataFrame, sf_dir: str, ledger_dir: str | None = None
) -> DataFrame:
    """Mask the secrets in every document, and update ``n_chars`` where the text changed. No rows are dropped.

    A ledger in ``ledger_dir`` persists across runs, so later runs scan only new texts.
    """
    ledger = SecretLedger(spark, ledger_dir or scratch_path(spark, "secret-ledger"))
    return ledger.redact(docs, length_column="n_chars")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids and verify that they decode to the text. Null text yields no ids."""
    return tokenize_and_verify(spread(docs), load_piece_model(piece_model_path()))


STAGES = [
    ("language_id", filter_languages),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("secret_scan", redact_secrets),
    ("sentencepiece", tokenize),
]

# Stages that only drop rows. Their outputs still contain unredacted secrets, so they are not retained after a run.
FILTERS = ("language_id", "simhash_near_dedup", "benchmark_decontamination")


def run(
    spark: SparkSession,
    sf_dir: str,
    run_id: str | None = None,
    model_dir: str | None = None,
    ledger_dir: str | None = None,
) -> DataFrame:
    """Run the pipeline on ``documents``. Each stage's output is written to shared storage and read by the next stage.

    A stage's output and scratch tables are deleted as soon as they are no longer needed. Reuse a ``run_id``, in this
    session or a later one, to resume after that run's last completed stage.

    For recurring batches, pass the ``model_dir`` of a saved language model, so that all batches are classified
    consistently regardless of their labels, and a shared ``ledger_dir`` for their secret scans.
    """
    options = {}
    if model_dir:
        options["language_id"] = {"model_dir": model_dir}
    if ledger_dir:
        options["secret_scan"] = {"ledger_dir": ledger_dir}
    return run_stages(
        read_table(spark, sf_dir, "documents"), STAGES, sf_dir, FILTERS, run_id, options
    )


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "data_dir", help="the folder that holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output_dir", help="where to write the token ids; must not exist yet"
    )
    parser.add_argument("--run-id", help="repeat an id to resume that run")
    parser.add_argument(
        "--language-model",
        help="the folder of a saved model, in place of one learned from the labels",
    )
    parser.add_argument(
        "--secret-ledger",
        help="a folder that remembers scanned texts from one run to the next",
    )
    args = parser.parse_args()
    tokens = run(
        build_session(),
        args.data_dir,
        args.run_id,
        args.language_model,
        args.secret_ledger,
    )
    tokens.write.parquet(args.output_dir)


if __name__ == "__main__":
    main()

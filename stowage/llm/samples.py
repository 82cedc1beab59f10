"""Size-limited document sampling for training the classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, xxhash64

from stowage.llm.columns import document_key, text_or_empty


def sample_documents(
    docs: DataFrame, max_rows: int, candidates: DataFrame | None = None
) -> DataFrame:
    """Sample up to ``max_rows`` distinct documents, returning ``text`` and its hash key ``draw``.

    ``candidates``, if given, must have one row per ``doc_id``. Sampling is restricted to those ids,
    and its other columns are included in the result. The smallest hashes are selected, so the
    sample does not depend on row order or partitioning. Keys are sampled first and broadcast, so
    only the sampled texts are shuffled.
    """
    if max_rows < 1:
        raise ValueError("a sample must have room for at least one row")
    hashed = docs.select("doc_id", xxhash64(document_key()).alias("draw"), "text")
    keys = (
        hashed.drop("text")
        if candidates is None
        else hashed.drop("text").join(candidates, "doc_id")
    )
    sampled_keys = keys.drop("doc_id").distinct().orderBy("draw").limit(max_rows)
    texts = hashed.select("draw", text_or_empty().alias("text"))
    return texts.join(broadcast(sampled_keys), "draw").distinct()

"""Small document tables that the tests build.  All texts are made up."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark: SparkSession, texts: list[tuple[int | None, str | None]]) -> DataFrame:
    return spark.createDataFrame([(i, t, None, "s", None) for i, t in texts], SCHEMA)


def odd_texts(seed: int = 0) -> list[tuple[int | None, str | None]]:
    """NULL, empty, blank, one-word, very long, copied, slightly changed and
    non-ASCII texts, repeated rows and a row without an id."""
    chance = random.Random(seed)
    words = ["the", "of", "Café", "ÉTÉ", "x1", "naïve", "日本", "tree", "River", "stone", "a b", "end."]
    base = [chance.choice(words) + str(chance.randrange(40)) for _ in range(120)]
    near = base[:60] + ["changed"] + base[61:]
    line = "A line that is long enough to count as repeated boilerplate"
    texts: list[tuple[int | None, str | None]] = [
        (1, None), (2, ""), (3, " \t\n"), (4, "word"), (5, "word"), (6, " ".join(base)), (7, " ".join(base)),
        (8, " ".join(near)), (9, " ".join(base).upper()), (10, "\n".join(base)), (11, " "),
        (12, " ".join(chance.choice(words) for _ in range(30_000))), (13, "word"), (13, "word"), (13, "other text"),
        (None, " ".join(base)), (-5, "Word"), (14, "x" * 50_000), (15, "tail " + " ".join(base[20:50]) + " head")]
    texts += [(20 + k, f"{k} start\n  {line.upper() if k % 2 else line}\t\nrest {k}\n{line}") for k in range(6)]
    return texts


def with_clashing_columns(docs: DataFrame) -> DataFrame:
    """``docs`` with extra columns named like the operators' own ones."""
    names = ["score", "fingerprint", "component_id", "n_lines", "dropped", "row", "lines", "hits", "items", "bucket",
             "node", "root", "kept_id", "position", "slice", "tokens", "keep_id", "digest", "shard"]
    return docs.selectExpr("*", *(f"'x' AS `{name}`" for name in names))

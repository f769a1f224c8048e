"""Language identification by rank-order profiles of character n-grams.

A language's profile is the list of its most frequent n-grams, most frequent first. A document
gets the language whose profile its own list is least out of place with: for each n-gram, how many
ranks apart it stands in the two lists, or the profile's length where the language lacks it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNDETERMINED = "und"
BLANK = 32
PIECE = 1 << 20


@cache
def _letters() -> np.ndarray:
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def ngram_counts(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The 1- to 3-grams of the lower-cased words of ``text``, as sorted codes, and their counts.

    Words are runs of letters with a blank on either side; n-grams do not span two words. A code
    packs the n-gram's characters, 21 bits each.
    """
    points = np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), np.uint32)
    letter = _letters()[points]
    if not letter.any():
        return np.empty(0, np.int64), np.empty(0, np.int64)
    keep = letter.copy()
    keep[1:] |= letter[:-1]  # one blank for each run of other characters
    chars = np.concatenate([[BLANK], np.where(letter, points, BLANK)[keep], [BLANK, BLANK, BLANK]]).astype(np.int64)
    codes, counts = [], []
    for start in range(0, len(chars) - 3, PIECE):  # long texts are counted piece by piece
        a, b, c = (chars[start + i:min(start + PIECE, len(chars) - 3) + i] for i in range(3))
        pair = a << 21 | b
        full = b != BLANK
        found = np.unique(np.concatenate([a[a != BLANK], pair[full | (a != BLANK)], (pair << 21 | c)[full]]),
                          return_counts=True)
        codes.append(found[0])
        counts.append(found[1])
    return (codes[0], counts[0]) if len(codes) == 1 else merge_counts(codes, counts)


def merge_counts(codes: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    every, where = np.unique(np.concatenate(codes), return_inverse=True)
    return every, np.bincount(where, np.concatenate(counts)).astype(np.int64)


@dataclass(frozen=True)
class Profiles:
    """``ranks[i, j]`` is the rank of n-gram ``codes[i]`` in ``languages[j]``, or ``size`` if it is not in its profile."""

    languages: list[str]
    codes: np.ndarray
    ranks: np.ndarray
    size: int


def learn_profiles(docs: DataFrame, text: str = "text", language: str = "lang", size: int = 300) -> Profiles:
    """Count n-grams per language over all ``docs`` and keep the ``size`` most frequent of each.

    Rows with a null text or language teach nothing. Only the profiles reach the driver.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, texts in batch.groupby("language")["text"]:
                codes, counts = merge_counts(*map(list, zip(*map(ngram_counts, texts))))
                yield pd.DataFrame({"language": name, "code": codes, "n": counts})

    known = docs.select(F.col(language).cast("string").alias("language"), F.col(text).alias("text")).dropna()
    totals = (known.mapInPandas(count, "language string, code long, n long")
              .groupBy("language", "code").agg(F.sum("n").alias("n")))
    rank = F.row_number().over(Window.partitionBy("language").orderBy(F.desc("n"), "code")) - 1
    rows = totals.select("language", "code", rank.alias("rank")).where(F.col("rank") < size).collect()
    languages = sorted({r.language for r in rows})
    codes = np.array(sorted({r.code for r in rows}), np.int64)
    ranks = np.full((len(codes) + 1, len(languages)), size, np.int32)  # the last row is for unknown n-grams
    at, of = {c: i for i, c in enumerate(codes.tolist())}, {x: i for i, x in enumerate(languages)}
    for r in rows:
        ranks[at[r.code], of[r.language]] = r.rank
    return Profiles(languages, codes, ranks, size)


def out_of_place(text: str | None, profiles: Profiles) -> np.ndarray | None:
    """The distance of ``text`` to each language, from 0 to 1; None if it has no letter."""
    codes, counts = ngram_counts(text)
    if not len(codes):
        return None
    codes = codes[np.argsort(-counts, kind="stable")[:profiles.size]]
    at = np.searchsorted(profiles.codes, codes)
    at[profiles.codes[np.minimum(at, len(profiles.codes) - 1)] != codes] = len(profiles.codes)
    theirs = profiles.ranks[at]
    apart = np.abs(theirs - np.arange(len(codes), dtype=np.int32)[:, None])
    apart[theirs == profiles.size] = profiles.size
    return apart.sum(0) / (profiles.size * len(codes))


def identify(text: Column, profiles: Profiles) -> Column:
    """A struct of ``language`` and ``score`` for each text.

    The score is 1 minus the distance to the language's profile. Ties go to the first language in code
    point order. A text that is null or has no letter, or any text if no language was learned, is
    ``und`` with score 0.
    """
    @F.pandas_udf("language string, score double")
    def best(texts: pd.Series) -> pd.DataFrame:
        out = []
        for text in texts:
            apart = out_of_place(text, profiles) if profiles.languages else None
            i = None if apart is None else int(apart.argmin())
            out.append((UNDETERMINED, 0.0) if i is None else (profiles.languages[i], 1 - float(apart[i])))
        return pd.DataFrame(out, columns=["language", "score"])

    return best(text)

"""Document quality: counts of text faults and a likelihood ratio against the corpus.

A document is kept when it passes two plain rules (enough words, few repeated
passages) and reads more like the trusted documents than junk does: the mean log
ratio of its byte n-grams under a model of trusted text and one of the whole
corpus must reach a threshold. The ratio is a mean per n-gram, so length doesn't
matter, and every document is judged by the same fixed threshold.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from feederlens.llm.ngram_models import NgramSettings, log_ratios, mean_ratio, sampled_ids
from feederlens.llm.text import map_columns, sequences, split_words

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
# Trusted text scores about 0. At -0.6, n-grams are on average half as common in trusted text as in all.
MIN_RATIO = -0.6

_SYMBOLS = np.zeros(256, dtype=bool)
_SYMBOLS[list(b"#*$%&|<>")] = True

COUNTS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def _repeated_lines(text: bytes) -> int:
    lines = [x for x in text.split(b"\n") if x.strip()]
    return len(lines) - len(set(lines))


def text_faults(texts: pa.Array, window: int = 8) -> list[np.ndarray]:
    """Words, characters in words, symbols, repeated lines, and words in repeated windows of each text."""
    words = split_words(texts)
    count = np.diff(words.first)
    opens = np.cumsum(np.concatenate([[0], (words.raw & 0xC0) != 0x80]))
    chars = np.concatenate([[0], np.cumsum(opens[words.end] - opens[words.start])])
    from_symbol = np.concatenate([[0], np.cumsum(_SYMBOLS[words.raw])])
    symbols = np.concatenate([[0], np.cumsum(from_symbol[words.end] - from_symbol[words.start])])
    grams, at = sequences(words, window)
    order = np.lexsort((grams, words.row[at]))
    same = (grams[order[1:]] == grams[order[:-1]]) & (words.row[at[order[1:]]] == words.row[at[order[:-1]]])
    often = np.union1d(at[order[1:][same]], at[order[:-1][same]])
    step = np.bincount(often, minlength=len(words.code) + 1) - np.bincount(often + window, minlength=len(words.code) + 1)
    repeated = np.concatenate([[0], np.cumsum(np.cumsum(step[:len(words.code)]) > 0)])
    lines = np.array([_repeated_lines(t.as_buffer().to_pybytes()) if t.is_valid else 0 for t in texts], dtype=np.int64)
    per = lambda total: total[words.first[1:]] - total[words.first[:-1]]
    return [count, per(chars), per(symbols), lines, per(repeated)]


def quality_verdicts(docs: DataFrame, trusted: DataFrame, settings: NgramSettings = NgramSettings(),
                     min_ratio: float = MIN_RATIO) -> DataFrame:
    """Judge every document; ``trusted`` holds the doc_ids of good documents.

    Adds the fault counts, ``base_failed``, ``ratio`` (the mean log likelihood
    ratio) and ``kept``. A null or empty text has no words and fails. Repeated
    rows get the same verdict, and existing columns of these names are replaced.
    At most ``settings.trusted_rows`` trusted documents are used; with none at
    all, every ratio is near 0 and the plain rules decide.
    """
    ids = sampled_ids(trusted, settings.trusted_rows)
    ratios = log_ratios(docs, ids, settings) if len(ids) else np.zeros(1 << settings.bits, np.int64)

    def judge(batch: pa.RecordBatch) -> list[pa.Array]:
        counts = text_faults(batch["text"])
        failed = (counts[0] < MIN_WORDS) | (100 * counts[4] > MAX_REPEATED_PERCENT * counts[0])
        ratio = mean_ratio(batch["text"], ratios, settings)
        return [*(pa.array(c.astype(np.int64)) for c in counts), pa.array(failed), pa.array(ratio), pa.array(~failed & (ratio >= min_ratio))]

    return map_columns(docs, judge, COUNTS + ", base_failed boolean, ratio double, kept boolean")

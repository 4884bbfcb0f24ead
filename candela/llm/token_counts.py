"""Token counts through a digest cache.

A count depends only on the text and the tokenizer, so counts are stored under the digests of both.
A run joins its texts' digests to the stored counts, encodes each text that has none once, however
many documents share it, and appends the new counts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from candela.llm.arrow_text import text_slices

_STORED = "digest binary, n_tokens long"
# A space next to another white-space character; any character that a tokenizer may take for one.
_BLANK = r"[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{180e}\x{2000}-\x{200b}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{feff}]"
_UNEVEN = f"{_BLANK} | {_BLANK}"
_JOINED = 2000


def token_counter(definition: str) -> Callable[[pa.Array], np.ndarray]:
    """A function that counts the tokens of an array of texts as the tokenizer of this JSON definition does.

    A lone space always starts a new word of a byte-level tokenizer, so a text's count is the sum
    over its words, and each distinct word of the array is encoded once. Texts with wider gaps are
    encoded whole. No begin, end or padding tokens are added and nothing is truncated.
    """
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    opens_word = np.zeros(tokenizer.get_vocab_size(), bool)
    opens_word[[i for token, i in tokenizer.get_vocab().items() if token.startswith("\u0120")]] = True  # a space byte
    encode = lambda texts: [e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def count(texts: pa.Array) -> np.ndarray:
        words = pc.split_pattern(texts, " ")
        at = words.offsets.to_numpy() - words.offsets[0].as_py()
        coded = words.flatten().dictionary_encode()
        distinct, sizes = coded.dictionary.to_pylist(), np.ones(len(coded.dictionary), np.int64)
        filled = [i for i, w in enumerate(distinct) if w]
        for i in range(0, len(filled), _JOINED):
            part = filled[i : i + _JOINED]
            ids = np.array(encode([" " + " ".join([distinct[k] for k in part])])[0])
            sizes[part] = np.diff(np.append(np.flatnonzero(opens_word[ids]), len(ids)))
        total = np.concatenate([[0], np.cumsum(sizes[coded.indices.to_numpy()])])
        found = total[at[1:]] - total[at[:-1] + 1]  # the first word has no space before it
        for i in range(0, len(texts), _JOINED):
            found[i : i + _JOINED] += [len(ids) for ids in encode([distinct[k] for k in coded.indices.to_numpy()[at[:-1][i : i + _JOINED]]])]
        for i in np.flatnonzero(pc.match_substring_regex(texts, _UNEVEN).to_numpy(zero_copy_only=False)):
            found[i] = len(encode([texts[int(i)].as_py()])[0])
        return found

    return count


def count_tokens(docs: DataFrame, tokenizer_file: str, cache_dir: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, n_bytes, n_tokens`` for every row; new counts are appended under ``cache_dir``.

    The tokenizer is a byte-level BPE in the JSON format of the ``tokenizers`` library; its file is
    read once on the driver. A null text is empty and has no tokens. Other columns are ignored and
    repeated rows give repeated results. Concurrent runs may store a count twice, which is harmless.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    shared = spark.sparkContext.broadcast(definition)
    stored = f"{cache_dir}/{hashlib.sha256(definition.encode()).hexdigest()[:32]}"
    spark.createDataFrame([], _STORED).write.mode("ignore").parquet(stored)
    filled = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(F.col(key).alias("id"), filled.alias("text"), F.unhex(F.sha2(filled.cast("binary"), 256)).alias("digest"))

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        count = token_counter(shared.value)
        for batch in batches:
            for part, _, _ in text_slices(batch, "text", 8 << 20):
                counts = count(part.column("text").cast(pa.large_string()))
                yield pa.RecordBatch.from_arrays([part.column("digest"), pa.array(counts, pa.int64())], names=["digest", "n_tokens"])

    texts = rows.groupBy("digest").agg(F.first("text").alias("text"))
    misses = texts.join(spark.read.schema(_STORED).parquet(stored), "digest", "left_anti")
    misses.mapInArrow(encode, _STORED).write.mode("append").parquet(stored)
    counts = spark.read.schema(_STORED).parquet(stored).groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))
    sized = rows.select("id", F.octet_length("text").cast("long").alias("n_bytes"), "digest")
    return sized.join(counts, "digest").select(F.col("id").alias(key), "n_bytes", "n_tokens")

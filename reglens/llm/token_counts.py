"""Token counts of whole texts under a given tokenizer.

Texts are encoded in batches inside an Arrow function that returns only the
counts.  Batches are balanced by bytes, and texts are split where no token can
cross: before a single space between two non-blank characters, where a
byte-level vocabulary always begins a new word.  The pieces' counts add up to
the text's.  A batch's pieces are encoded together, each distinct one once.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import pandas as pd
from pyspark.sql import DataFrame, functions as F

from reglens.llm.batches import parts_by_size

#: Pieces remembered between batches; beyond it the memory starts anew.
KNOWN_PIECES = 1_200_000
#: Whatever some definition of blank characters holds.
BLANK = r"\s\x1c-\x1f\x85\u180e\u200b"
SAFE_BOUNDARY = re.compile(rf"(?<=[^{BLANK}])(?= [^{BLANK}])")
BLANK_BESIDE_SPACE = re.compile(rf" (?:[{BLANK}]|(?<=[{BLANK}] ))")
#: Bytes of texts that are encoded together.
BATCH_BYTES = 1 << 22


def _load(path: str) -> Callable[[list[str]], list[int]]:
    """A function that counts the tokens of texts with one tokenizer file."""
    if path.endswith(".model"):
        from sentencepiece import SentencePieceProcessor

        pieces = SentencePieceProcessor(model_file=path)
        return lambda texts: [len(ids) for ids in pieces.encode(texts, num_threads=1)]

    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(texts: list[str]) -> list[int]:
        return [len(e) for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    if not _begins_words_at_spaces(tokenizer):
        return encode
    known: dict[str, int] = {}  # tokens of a piece after a space

    def count(texts: list[str]) -> list[int]:
        if len(known) > KNOWN_PIECES:
            known.clear()
        split = [split_at_spaces(text) for text in texts]
        firsts = encode([first for first, _ in split])
        new = list(set(chain.from_iterable(rest for _, rest in split)).difference(known))
        known.update(zip(new, encode([f" {piece}" for piece in new])))
        return [n + sum(map(known.__getitem__, rest)) for n, (_, rest) in zip(firsts, split)]

    return count


def split_at_spaces(text: str) -> tuple[str, list[str]]:
    """A text's first piece and the others, without the space before each."""
    if text[:1] == " " or text[-1:] == " " or BLANK_BESIDE_SPACE.search(text):
        first, *rest = SAFE_BOUNDARY.split(text)
        return first, [piece[1:] for piece in rest]
    first, *rest = text.split(" ")
    return first, rest


def _begins_words_at_spaces(tokenizer: object) -> bool:
    """Whether a single space always begins a new word: so it does in
    byte-level vocabularies that add no space and change no text."""
    made = json.loads(tokenizer.to_str())
    before, model = made.get("pre_tokenizer") or {}, made["model"]
    return (made.get("normalizer") is None and before.get("type") == "ByteLevel" and before.get("use_regex", True)
            and not before.get("add_prefix_space") and not model.get("dropout")
            and not any(" " in t["content"] or t["lstrip"] or t["rstrip"] or t["content"][:1].isalpha()
                        for t in made["added_tokens"]))


@lru_cache(maxsize=2)
def counter(path: str) -> Callable[[list[str]], list[int]]:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already use the cores
    return _load(path)


def token_counts(docs: DataFrame, tokenizer: str, limit: int = 1024, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Count the tokens of every whole text.

    ``tokenizer`` is the path of the vocabulary file, the same on every
    executor.  Returns ``id_col``, ``n_bytes`` (UTF-8), ``n_tokens`` (without
    added special tokens) and ``over_limit``, whether they exceed ``limit``.
    NULL and empty texts have 0 tokens; repeated rows are counted each.  Other
    columns are ignored.
    """

    @F.pandas_udf("long")
    def count(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        count_batch = counter(tokenizer)
        for texts, sizes in batches:
            yield pd.Series([n for part in parts_by_size(sizes, BATCH_BYTES)
                             for n in count_batch(texts[part].tolist())], dtype="int64")

    text = F.coalesce(F.col(text_col), F.lit(""))
    n_bytes = F.octet_length(text).cast("bigint")
    counted = docs.select(F.col(id_col), n_bytes.alias("n_bytes"), count(text, n_bytes).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)

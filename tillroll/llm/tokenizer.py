"""Run a ``tokenizers`` tokenizer in Spark tasks, once per distinct word rather than per text."""

import os
from collections.abc import Callable, Sequence
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

CACHE_BYTES = 72 << 20
WORDS_PER_CALL = 4096
WORDS_PER_TEXT = 32

WordConverter = Callable[[Sequence[str]], list[list] | pa.ListArray]

# All current and former Unicode whitespace characters.
_WHITE_SPACE = [
    chr(code_point)
    for code_point in (
        *range(0x09, 0x0E),
        0x20,
        0x85,
        0xA0,
        0x1680,
        0x180E,
        *range(0x2000, 0x200B),
    )
    + (0x2028, 0x2029, 0x202F, 0x205F, 0x3000)
]
# Synthetic input for detecting tokenizers that merge across word boundaries.
_PROBE_WORDS = [
    "It's",
    " 12345",
    "  a.",
    "\n\nB)",
    "\r\n é",
    "\t-",
    " 'll",
    " of",
    " the",
    " ",
]


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"], name))


class SharedTokenizer:
    """A tokenizer that is broadcast to the executors and loaded once per Python worker.

    Truncation and padding are disabled. Tokens must not span a word and its trailing whitespace;
    a tokenizer is rejected if a best-effort check detects such tokens.
    """

    def __init__(self, spark: SparkSession, path: str):
        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        if not _encodes_word_by_word(tokenizer):
            raise ValueError(f"{path} forms tokens across the end of a word")
        self._shared = spark.sparkContext.broadcast({"tokenizer": tokenizer})

    @property
    def tokenizer(self) -> Tokenizer:
        return self._shared.value["tokenizer"]

    def encode_words(self, words: Sequence[str]) -> list[list[int]] | pa.ListArray:
        """Return the token ids of each word.

        Per-call overhead exceeds the cost of encoding a short word, so words are batched. Each is
        terminated by a special token found in none of them, which prevents merges across words.
        """

        def encode(text: str) -> list[int]:
            return self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[
                0
            ].ids

        # A task has one core, but the library defaults to one thread per core on the machine.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        for (
            separator_id,
            separator,
        ) in self.tokenizer.get_added_tokens_decoder().items():
            if separator.normalized or separator.content in "".join(words):
                continue
            chunks = (
                words[i : i + WORDS_PER_TEXT]
                for i in range(0, len(words), WORDS_PER_TEXT)
            )
            texts = (separator.content.join([*chunk, ""]) for chunk in chunks)
            ids = np.fromiter(chain.from_iterable(map(encode, texts)), np.uint32)
            word_ends = np.flatnonzero(ids == separator_id)
            if len(word_ends) == len(words):
                offsets = np.append(0, word_ends - np.arange(len(word_ends))).astype(
                    np.int32
                )
                return pa.ListArray.from_arrays(offsets, np.delete(ids, word_ends))
        return list(map(encode, words))

    def map_words(
        self, texts: pa.Array, convert: WordConverter, item: pa.DataType
    ) -> tuple[pa.ListArray, np.ndarray, np.ndarray]:
        """Convert each word, including its leading whitespace, to a list of ``item`` values.

        Returns one list per distinct word, each word's index into those lists, and each text's
        word bounds. Results are cached per worker, so ``convert`` must be the same on every call.
        """
        words, bounds = _split_after_words(texts)
        encoded = words.dictionary_encode()
        cache = self._shared.value.setdefault("cache", _WordCache(pa.list_(item)))
        return (
            cache.get(encoded.dictionary, convert),
            encoded.indices.to_numpy(),
            bounds,
        )


class _WordCache:
    """Arrow-backed cache of converted words. Eviction keeps the oldest half (the common words)."""

    def __init__(self, list_type: pa.DataType):
        self._known = pa.schema({"word": pa.string(), "list": list_type}).empty_table()

    def get(self, words: pa.Array, convert: WordConverter) -> pa.ListArray:
        indices = pc.index_in(self._known["word"], value_set=words)
        hits = indices.drop_null().to_numpy()
        cached_lists = self._known["list"].filter(indices.is_valid()).combine_chunks()
        misses = np.delete(np.arange(len(words)), hits)
        new_words = words.take(misses)
        starts = range(0, len(misses), WORDS_PER_CALL)
        batches = (new_words.slice(start, WORDS_PER_CALL) for start in starts)
        converted = [
            pa.array(convert(_to_string_list(batch)), cached_lists.type)
            for batch in batches
        ]
        new_lists = pa.chunked_array(converted, cached_lists.type).combine_chunks()
        self._remember(pa.table([new_words, new_lists], schema=self._known.schema))
        order = np.empty(len(words), np.int64)
        order[np.concatenate([hits, misses])] = np.arange(len(words))
        return pa.concat_arrays([cached_lists, new_lists]).take(order)

    def _remember(self, new_entries: pa.Table) -> None:
        self._known = pa.concat_tables([self._known, new_entries])
        if self._known.nbytes > CACHE_BYTES:
            batches = self._known.to_batches()
            num_retained = np.searchsorted(
                np.cumsum([batch.nbytes for batch in batches]), CACHE_BYTES / 2
            )
            self._known = pa.Table.from_batches(
                batches[:num_retained], new_entries.schema
            )


def _to_string_list(words: pa.Array) -> list[str]:
    return words.to_numpy(zero_copy_only=False).tolist()


def _split_after_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts wherever ASCII whitespace follows a non-whitespace character."""
    texts = texts.cast(pa.string())
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int32, len(texts) + 1, 4 * texts.offset)
    data = np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]

    space_offsets = np.flatnonzero(
        (data == ord(" ")) | ((data >= ord("\t")) & (data <= ord("\r")))
    )
    follows_word = np.ones(len(space_offsets), bool)
    prev_bytes = np.zeros(len(space_offsets), np.uint32)
    for length in (1, 2, 3):
        prev_bytes |= data.take(space_offsets - length, mode="clip").astype(
            np.uint32
        ) << 8 * (length - 1)
        whitespace_codes = [
            int.from_bytes(raw)
            for raw in map(str.encode, _WHITE_SPACE)
            if len(raw) == length
        ]
        follows_word &= ~np.isin(prev_bytes, whitespace_codes)

    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[space_offsets[follows_word]] = is_boundary[offsets] = True
    word_offsets = np.flatnonzero(is_boundary).astype(np.int32)
    buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(data)]
    words = pa.Array.from_buffers(pa.string(), len(word_offsets) - 1, buffers)
    return words, np.searchsorted(word_offsets, offsets)


def _encodes_word_by_word(tokenizer: Tokenizer) -> bool:
    def encode(text: str) -> list[int]:
        return tokenizer.encode(text, add_special_tokens=False).ids

    for token in tokenizer.get_added_tokens_decoder().values():
        if token.lstrip or token.rstrip or token.content.split() != [token.content]:
            return False
    return encode("".join(_PROBE_WORDS)) == [
        token for word in _PROBE_WORDS for token in encode(word)
    ]

"""Turning texts into token ids inside a task, with a ready-made tokenizer of the ``tokenizers`` library."""

from __future__ import annotations

import re
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import AddedToken, Tokenizer

from race_lake.llm.batches import TextFunction, WordBatch

_TOKEN_IDS_TYPE = pa.list_(pa.uint32())
_MAX_CACHED_WORDS = 2_000_000
_WORDS_PER_CALL = 256
_PROBE_TEXT = " It's 12 o'clock , isn't  it?\tYes\n\nno\x0b3 4\x0c. .\r\nÇa \u0301va 日本 語 of the New York "
# An added token of another form could span words, or be taken for a plain one.
_SPECIAL_TOKEN = re.compile(r"[<\[]\S+[>\]]")
_PLAIN_WORD = "^[A-Za-zÀ-ÖØ-öø-ÿ]+[.,]?$"
_PLAIN_PROBE_WORDS = ["The", "END.", "Déjà,", "mcDuff", "a."]


def build_text_encoder(definition: str) -> TextFunction:
    """A function from texts to their lists of ids, without truncation, padding or added special tokens.

    Some tokenizers drop white space and encode each word on its own. A probe text shows whether this one
    does; if so, each distinct word is encoded only once, which is several times faster.
    """
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    whole, *words = _encode(tokenizer, [_PROBE_TEXT, *_PROBE_TEXT.split()])
    bracketed = all(
        _SPECIAL_TOKEN.fullmatch(token.content)
        for token in tokenizer.get_added_tokens_decoder().values()
    )
    if bracketed and whole == list(chain.from_iterable(words)):
        return _WordEncoder(tokenizer).encode
    return lambda texts: pa.array(
        [_encode(tokenizer, [text])[0] for text in texts.to_pylist()], _TOKEN_IDS_TYPE
    )


def _encode(tokenizer: Tokenizer, texts: list[str]) -> list[list[int]]:
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    ]


class _WordEncoder:
    """Encodes texts word by word, and remembers the ids of the first two million distinct words."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        # No word holds a line break, so one can part many words in a single call.
        tokenizer.add_tokens([AddedToken("\n", normalized=False)])
        self.tokenizer = tokenizer
        self.separator = tokenizer.token_to_id("\n")
        self.words = pa.array([], pa.string())
        self.ids = pa.array([], _TOKEN_IDS_TYPE)
        probe = pa.array(_PLAIN_PROBE_WORDS)
        self.by_stem = self._ids_by_stem(probe) == self._ids_of(probe)

    def encode(self, texts: pa.Array) -> pa.Array:
        """The ids of each text."""
        words = WordBatch.of(texts.cast(pa.string()))
        ids = (self._ids_by_stem if self.by_stem else self._ids_of)(
            words.vocabulary
        ).take(words.ids)
        return pa.ListArray.from_arrays(
            ids.offsets.take(np.cumsum([0, *words.counts])), ids.values
        )

    def _ids_by_stem(self, vocabulary: pa.Array) -> pa.Array:
        """Where case does not matter and a closing mark stands alone, ``Word,`` reuses the ids of ``word``."""
        plain = pc.match_substring_regex(vocabulary, _PLAIN_WORD)
        stems = pc.if_else(
            plain, pc.ascii_lower(pc.ascii_rtrim(vocabulary, ".,")), vocabulary
        )
        closed = pc.less(pc.binary_length(stems), pc.binary_length(vocabulary))
        marks = pc.if_else(closed, pc.utf8_slice_codeunits(vocabulary, -1), "")
        parts = pa.concat_arrays([stems, marks]).dictionary_encode()
        ids = self._ids_of(parts.dictionary).take(
            parts.indices.to_numpy().reshape(2, -1).T.ravel()
        )
        return pa.ListArray.from_arrays(ids.offsets.to_numpy()[::2], ids.values)

    def _ids_of(self, vocabulary: pa.Array) -> pa.Array:
        places = pc.index_in(self.words, vocabulary).fill_null(-1).to_numpy()
        slots = np.full(len(vocabulary), -1)
        slots[places[places >= 0]] = np.flatnonzero(places >= 0)
        new = vocabulary.filter(slots < 0)
        slots[slots < 0] = len(self.words) + np.arange(len(new))
        ids = pa.concat_arrays([self.ids, self._encode_words(new.to_pylist())])
        self.words, self.ids = (
            pa.concat_arrays([self.words, new])[:_MAX_CACHED_WORDS],
            ids[:_MAX_CACHED_WORDS],
        )
        return ids.take(slots)

    def _encode_words(self, words: list[str]) -> pa.Array:
        calls = (
            "\n".join([*words[at : at + _WORDS_PER_CALL], ""])
            for at in range(0, len(words), _WORDS_PER_CALL)
        )
        ids = np.fromiter(
            chain.from_iterable(_encode(self.tokenizer, [call])[0] for call in calls),
            np.uint32,
        )
        ends = np.flatnonzero(ids == self.separator) - np.arange(len(words))
        return pa.ListArray.from_arrays(
            np.insert(ends, 0, 0).astype(np.int32), ids[ids != self.separator]
        )

"""Encode text as little-endian 32-bit token ids using the `tokenizers` library."""

import re
from collections.abc import Sequence
from operator import attrgetter
from string import ascii_letters, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from chipledger.llm.word_memo import WordCache
from chipledger.llm.words import split_words

ID_TYPE = np.dtype("<u4")

_LETTERS = ascii_letters + "".join(filter(str.isalpha, map(chr, range(0xC0, 0x100))))
_SENTENCE_END = re.compile(r"""([.!?]["')\]]*(</w>)?|[\nĊ])$""")
_ID_OF_TOKEN = attrgetter("id")
# Detects whether a tokenizer ignores case and whitespace, and splits off trailing punctuation.
_PROBE_TEXT = f"It's 2024:  the ÉTÉ of\tStraße,\nnaïve... (really)?! The end; {_LETTERS}{punctuation}"


class _WordEncoder:
    """Encodes single words, passing lowercase Latin words directly to the tokenizer's model."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer
        self._spelling = {
            ord(letter): self._as_the_model_sees(letter) for letter in _LETTERS
        }

    def _as_the_model_sees(self, text: str) -> str:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        if normalizer is not None:
            text = normalizer.normalize_str(text)
        if pre_tokenizer is not None:
            text = "".join(piece for piece, _ in pre_tokenizer.pre_tokenize_str(text))
        return text

    def __call__(self, words: pa.Array) -> pa.Array:
        tokenize = self._tokenizer.model.tokenize
        ids = []
        offsets = [0]
        for word in words.to_numpy(zero_copy_only=False).tolist():
            if word.isascii() and word.isalpha():
                ids += map(_ID_OF_TOKEN, tokenize(word))
            elif not word.strip(_LETTERS):
                ids += map(_ID_OF_TOKEN, tokenize(word.translate(self._spelling)))
            else:
                ids += self._tokenizer.encode_batch_fast(
                    [word], add_special_tokens=False
                )[0].ids
            offsets.append(len(ids))
        buffers = np.array(offsets, np.int32) * ID_TYPE.itemsize, np.array(ids, ID_TYPE)
        return pa.Array.from_buffers(
            pa.binary(), len(words), [None, *map(pa.py_buffer, buffers)]
        )


class Encoder:
    """Encodes UTF-8 texts without special tokens, padding or truncation.

    If the tokenizer handles words independently, each distinct word is encoded once and cached,
    which is several times faster. Otherwise each text is encoded whole.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._word_ids = WordCache(_WordEncoder(self._tokenizer))
        self.by_word = self._word_by_word([_PROBE_TEXT.encode()]) == self._whole(
            [_PROBE_TEXT.encode()]
        )

    def encode(self, texts: Sequence[bytes]) -> list[bytes]:
        """Return the packed token ids of each text."""
        return self._word_by_word(texts) if self.by_word else self._whole(texts)

    def _word_by_word(self, texts: Sequence[bytes]) -> list[bytes]:
        words, indices, offsets = split_words(pa.array(texts, pa.string()))
        letters = pc.ascii_rtrim(words, punctuation)
        suffixes = pc.utf8_ltrim(words, _LETTERS)
        is_simple_word = pc.equal(
            pc.binary_join_element_wise(letters, suffixes, ""), words
        )
        ids = pc.binary_join_element_wise(
            self._word_ids.of(
                pc.if_else(is_simple_word, pc.utf8_lower(letters), words)
            ),
            self._word_ids.of(pc.if_else(is_simple_word, suffixes, "")),
            b"",
        )
        ids_by_text = pa.LargeListArray.from_arrays(offsets, ids.take(indices))
        return pc.binary_join(ids_by_text, b"").to_pylist()

    def _whole(self, texts: Sequence[bytes]) -> list[bytes]:
        encode = self._tokenizer.encode
        encodings = (encode(text.decode(), add_special_tokens=False) for text in texts)
        return [np.array(encoding.ids, ID_TYPE).tobytes() for encoding in encodings]


def sentence_end_ids(tokenizer_json: str) -> np.ndarray:
    """Return the sorted ids of tokens that end a sentence or a line."""
    vocabulary = Tokenizer.from_str(tokenizer_json).get_vocab()
    end_ids = sorted(
        token_id
        for token, token_id in vocabulary.items()
        if _SENTENCE_END.search(token)
    )
    return np.array(end_ids, ID_TYPE)

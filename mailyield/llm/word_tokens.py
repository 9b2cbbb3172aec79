"""Fast token ids for vocabularies that never join text across a space.

Most words of a corpus have been seen before, so each Python worker keeps the
ids of the words it has met and only new ones go through the tokenizer. A full
store keeps the words it met first, which are the frequent ones, and forgets
the rest, so memory stays bounded on any input.
"""

from __future__ import annotations

import codecs
import gc
import os
import unicodedata
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import lru_cache
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from mailyield.llm.memory import release_free_memory

MAX_WORDS = 1_200_000
#: A worker keeps this many words between tasks, when other work may need the memory.
IDLE_WORDS = 300_000
#: Texts are encoded together until they hold this many characters.
GROUP_CHARS = 6_000_000
#: White space next to white space, or other than a space or a line break; and the character that marks cuts.
#: Arrow's expressions know only the white space of ASCII by name.
OTHER_SPACE = "".join(f"\\x{{{code:x}}}" for code in range(0x10000) if chr(code).isspace() and chr(code) not in " \n")
UNEVEN_SPACE = f"[ \\n]{{2}}|[{OTHER_SPACE}\\x00]"
#: Vocabularies over bytes write the bytes that have no visible sign in Latin-1 as the characters from 256 on.
UNSEEN_BYTES = [*range(33), *range(127, 161), 173]
BYTE_SIGNS = "".join(chr(byte if byte not in UNSEEN_BYTES or byte == ord("\n") else 256 + UNSEEN_BYTES.index(byte)) for byte in range(256))


@contextmanager
def no_collection() -> Iterator[None]:
    """Spares Python the search for reference cycles while many small lists are made."""
    gc.disable()
    try:
        yield
    finally:
        gc.enable()


def _id_lists(data: list[bytes]) -> pa.LargeListArray:
    ends = np.cumsum([0, *map(len, data)]) // 4
    return pa.LargeListArray.from_arrays(ends, pa.array(np.frombuffer(b"".join(data), dtype="<u4")))


class WordStore:
    """Ids of the words met so far; subclasses say how new words and whole texts are encoded."""

    between = " "
    #: How many times GROUP_CHARS are encoded together.
    groups = 1

    def __init__(self) -> None:
        # Two Arrow arrays: as Python objects, the same words and ids take several times the memory.
        self.words = pa.array([""], pa.large_string())
        self.ids = _id_lists([b""])

    def separable(self, text: str) -> bool:
        """Whether the text's ids are those of its words between spaces."""
        raise NotImplementedError

    def find_whole(self, texts: list[str]) -> list[bool]:
        """Which of the texts are not separable."""
        return [text != "" and not self.separable(text) for text in texts]

    def spread(self, text: str) -> str:
        """A separable text with ``between`` wherever a word ends and the next begins."""
        return text

    def encode_whole(self, text: str) -> bytes:
        raise NotImplementedError

    def learn(self, words: set[str]) -> dict[str, bytes]:
        """Ids of words that are not in the store."""
        raise NotImplementedError

    def learn_all(self, words: pa.LargeStringArray) -> pa.LargeListArray:
        """Ids of distinct words that are not in the store, in their order."""
        new = words.to_pylist()
        learned = self.learn(set(new))
        return _id_lists([learned[word] for word in new])

    def encode_texts(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """Ids of each text; the new words of many texts are learned in one call."""
        group: list[str] = []
        size = 0
        for text in texts:
            group.append(text or "")
            size += len(group[-1])
            if size >= GROUP_CHARS * self.groups:
                yield from self._encode_group(group)
                group, size = [], 0
        yield from self._encode_group(group)

    def shrink(self, words: int = MAX_WORDS // 2) -> None:
        """Forget the words met last, down to the given number."""
        if len(self.words) > words:
            # A slice would hold on to the memory of the whole array.
            first = pa.array(np.arange(words))
            self.words, self.ids = self.words.take(first), self.ids.take(first)
        release_free_memory()

    def _encode_group(self, texts: list[str]) -> Iterator[bytes]:
        """Each distinct word of the group is looked up or learned once; Arrow does the splitting and joining."""
        whole = self.find_whole(texts)
        split = pc.split_pattern(pa.array(["" if apart else self.spread(text) for text, apart in zip(texts, whole)], pa.large_string()), self.between)
        coded, bounds = split.flatten().dictionary_encode(), split.offsets.to_numpy()
        del split
        if len(self.words) > MAX_WORDS:
            self.shrink()
        ids = self._ids_of(coded.dictionary)
        stream = ids.take(coded.indices).flatten().to_numpy()
        ends = np.concatenate([[0], np.cumsum(ids.value_lengths().to_numpy()[coded.indices.to_numpy()])])[bounds].tolist()
        del coded, ids
        # What comes between two groups needs the memory more than the next group does.
        release_free_memory()
        for text, apart, start, end in zip(texts, whole, ends, ends[1:]):
            yield self.encode_whole(text) if apart else stream[start:end].tobytes()

    def _ids_of(self, words: pa.LargeStringArray) -> pa.LargeListArray:
        """Ids of distinct words; new ones are learned and stored."""
        places = pc.index_in(words, value_set=self.words)
        unknown = words.filter(places.is_null())
        if len(unknown):
            learned = self.learn_all(unknown)
            at = places.to_numpy(zero_copy_only=False)
            places = pa.array(np.where(np.isnan(at), len(self.words) - 1 + np.cumsum(np.isnan(at)), at).astype(np.int64))
            self.words = pa.concat_arrays([self.words, unknown])
            self.ids = pa.concat_arrays([self.ids, learned])
        return self.ids.take(places)


class BytePairEncoder(WordStore):
    """Base of encoders for vocabularies over bytes; ids are little-endian 32-bit numbers, equal to those of each whole text."""

    #: Words that the tokenizer keeps together.
    plain = r"\pL+"

    def __init__(self, tokenizer_file: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]

    def encode_whole(self, text: str) -> bytes:
        return self._encode([text])[0]

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, dtype="<u4").tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def learn_all(self, words: pa.LargeStringArray) -> pa.LargeListArray:
        """Words of letters go straight to the vocabulary's merges; marks after them are words of their own."""
        found = pc.extract_regex(words, f"^(?P<stem>{self.plain})(?P<marks>[[:punct:]]*)$")
        plain = found.is_valid()
        stems, marks = (found.field(name).filter(plain).dictionary_encode() for name in ("stem", "marks"))
        others = self._encode([*marks.dictionary.to_pylist(), *words.filter(pc.invert(plain)).to_pylist()])
        # A word is two lists of ids: its stem's and its marks', or its own and the empty one that comes first.
        lists = pa.concat_arrays([_id_lists([b"", *others]), self._merged(stems.dictionary.to_pylist())])
        pairs = np.zeros((len(words), 2), dtype=np.int64)
        is_plain = plain.to_numpy(zero_copy_only=False)
        pairs[is_plain, 0] = stems.indices.to_numpy() + len(others) + 1
        pairs[is_plain, 1] = marks.indices.to_numpy() + 1
        pairs[~is_plain, 0] = np.arange(len(marks.dictionary), len(others)) + 1
        joined = lists.take(pa.array(pairs.reshape(-1)))
        return pa.LargeListArray.from_arrays(pa.array(np.cumsum([0, *joined.value_lengths().to_numpy().reshape(-1, 2).sum(axis=1)])), joined.flatten())

    def _merged(self, stems: list[str]) -> pa.LargeListArray:
        """Ids of words that the tokenizer keeps together."""
        tokenize = self.tokenizer.model.tokenize
        signs = codecs.charmap_decode("\n".join(stems).encode(), "strict", BYTE_SIGNS)[0].split("\n") if stems else []
        with no_collection():
            found = [[token.id for token in tokenize(word)] for word in signs]
        ends = np.fromiter(accumulate(map(len, found), initial=0), dtype=np.int64)
        return pa.LargeListArray.from_arrays(pa.array(ends), pa.array(np.fromiter(chain.from_iterable(found), dtype="<u4", count=ends[-1])))


class WordEncoder(BytePairEncoder):
    """Ids of a vocabulary that drops white space."""

    def __init__(self, tokenizer_file: str) -> None:
        super().__init__(tokenizer_file)
        self.lowers = self._encode(["AbC"]) == self._encode(["abc"])
        self.breaks_at_newline = self._encode(["a\nb"]) == self._encode(["a b"])
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True

    def separable(self, text: str) -> bool:
        if any(token in text for token in self.special):
            return False
        # Lower case of a sigma depends on its neighbours here but not in the tokenizer, which also composes accents.
        return text.isascii() or (not (self.lowers and "Σ" in text) and unicodedata.is_normalized("NFC", text))

    def spread(self, text: str) -> str:
        text = text.lower() if self.lowers else text
        return text.replace("\n", " ") if self.breaks_at_newline else text

    def ids_of(self, texts: list[str]) -> list[int]:
        """Ids of texts that are a single token each; others are left out."""
        encoded = [self.tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
        return [ids[0] for ids in encoded if len(ids) == 1]


class ByteLevelEncoder(BytePairEncoder):
    """Ids of a vocabulary in which a word takes the space before it along."""

    between = "\0"
    plain = r" ?\pL+"
    # All known words are searched once for each call, so fewer calls take less time.
    groups = 2

    def find_whole(self, texts: list[str]) -> list[bool]:
        uneven = pc.match_substring_regex(pa.array(texts, pa.large_string()), UNEVEN_SPACE).to_pylist()
        return [found or any(token in text for token in self.special) for text, found in zip(texts, uneven)]

    def spread(self, text: str) -> str:
        return text.replace(" ", "\0 ").replace("\n", "\0\n\0")


@lru_cache(maxsize=2)
def cached_byte_encoder(tokenizer_file: str) -> ByteLevelEncoder:
    """One encoder for all tasks of a Python worker."""
    return ByteLevelEncoder(tokenizer_file)


@lru_cache(maxsize=2)
def cached_encoder(tokenizer_file: str) -> WordEncoder:
    """One encoder for all tasks of a Python worker."""
    return WordEncoder(tokenizer_file)

"""Token ids of whole texts, computed once for every distinct run between spaces.

Byte-pair tokenizers cut a text into small matches before they merge anything, and no match
reaches over a space or a line break that is followed by another character. So the ids of a text
are the joined ids of its runs between such places, and a worker needs to tokenize each distinct
run only once.
"""

from __future__ import annotations

import os
import re
import string
import unicodedata
from collections.abc import Callable, Iterable
from functools import lru_cache
from itertools import chain, filterfalse, pairwise

import numpy as np

#: White space that stays with the white space after it, or ends the text.
_OPEN_SPACE = re.compile(r"[ \n](?!\S)")
_CUT = re.compile(r" (?=\S)|(?=\n\S)")
#: Signs that form a match of their own after a word of letters (an apostrophe can take letters with it).
_SIGNS = string.punctuation.replace("'", "")

Encode = Callable[[list[str]], list[bytes]]


class TextEncoder:
    """Ids of whole texts as little-endian 32-bit arrays.

    ``encode`` gives the packed ids of each of a list of strings. ``encode_words`` does the same, only
    faster, for words of letters, each with a space before it if the tokenizer ``keeps_spaces``;
    one that does not drops all white space. At most about ``limit`` runs are remembered.
    """

    def __init__(self, encode: Encode, keeps_spaces: bool = True, limit: int = 600_000, encode_words: Encode | None = None):
        self._encode, self._keeps, self._limit = encode, keeps_spaces, limit
        self._signs = lru_cache(1 << 12)(lambda signs: encode([signs])[0])
        self._encode_words = encode_words or (lambda words: encode([self._spelled(word) for word in words]))
        self._known: dict[str, bytes] = {}

    def _runs(self, text: str) -> list[str]:
        """The runs of a text. A run that follows a space comes without it, one that follows a line
        break begins with that, and the first of the text is marked by a space before it."""
        if not self._keeps:
            return text.replace("\n", " ").split(" ")
        runs = _CUT.split(text) if _OPEN_SPACE.search(text) else text.replace("\n", " \n").split(" ")
        runs[0] = " " + runs[0]
        return runs

    def _spelled(self, run: str) -> str:
        """The part of a text that a run stands for."""
        if not self._keeps or run[:1] == "\n":
            return run
        return run[1:] if run[:1] == " " else " " + run

    def _is_word(self, run: str) -> bool:
        """Whether a run is letters only, also after a tokenizer that drops white space normalized it."""
        return run.isalpha() and (self._keeps or run.isascii() or unicodedata.normalize("NFC", run).lower().isalpha())

    def _learn(self, runs: set[str]) -> None:
        words, signed, others = set(), [], []
        for run in runs:
            word = run.rstrip(_SIGNS)
            if not self._is_word(word):
                others.append(run)
                continue
            if word != run:
                signed.append((run, word))
            if word not in self._known:
                words.add(word)
        words = list(words)
        self._known.update(zip(words, self._encode_words(words), strict=True))
        self._known.update((run, self._known[word] + self._signs(run[len(word) :])) for run, word in signed)
        self._known.update(zip(others, self._encode([self._spelled(run) for run in others]), strict=True))

    def all_ids(self, texts: Iterable[str | None], together: int = 250) -> list[np.ndarray]:
        """Ids of each text; new runs of ``together`` texts are learned at once."""
        texts, found = [t or "" for t in texts], []
        for i in range(0, len(texts), together):
            runs = [self._runs(t) for t in texts[i : i + together]]
            new = set(filterfalse(self._known.__contains__, chain.from_iterable(runs)))
            if len(self._known) + len(new) > self._limit:
                self._known, new = {}, set(chain.from_iterable(runs))
            self._learn(new)
            found += [np.frombuffer(b"".join(map(self._known.__getitem__, r)), "<u4") for r in runs]
        return found

    def ids(self, text: str | None) -> np.ndarray:
        return self.all_ids([text])[0]


def packed(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


@lru_cache(2)
def library_encoder(tokenizer_json: str, keeps_spaces: bool = True) -> TextEncoder:
    """Encoder over the ``tokenizers`` library for the content of one of its JSON files, without special tokens.

    A worker keeps it, with the runs it knows, for its next tasks.
    """
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on every core already
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = True

    def encode(runs: list[str]) -> list[bytes]:
        return [packed(e.ids) for e in tokenizer.encode_batch_fast(runs, add_special_tokens=False)]

    return TextEncoder(encode, keeps_spaces, encode_words=_word_encoder(tokenizer_json, keeps_spaces))


def _word_encoder(tokenizer_json: str, keeps_spaces: bool, together: int = 100) -> Encode:
    """Encodes words of letters many at a time, as one text without the tokenizer's costly pattern.

    Where no token has a space after a letter, no merge reaches from a word into the next; otherwise
    the text is cut at its spaces. The tokens that begin with a space,
    or those that the vocabulary marks as a word's end, tell the words apart again.
    """
    from tokenizers import Tokenizer, pre_tokenizers

    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = True
    vocabulary = tokenizer.get_vocab()
    # Ġ is a space and Âł a no-break space, which never stands between letters.
    apart = keeps_spaces and not any("Ġ" in token.lstrip("Ġ") and "ĠÂł" not in token for token in vocabulary)
    cut = [] if apart else [pre_tokenizers.Split(" ", "merged_with_next" if keeps_spaces else "removed")]
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence([*cut, pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
    edge = np.zeros(max(vocabulary.values()) + 1, bool)
    edge[[i for token, i in vocabulary.items() if (token[0] == "Ġ" if keeps_spaces else token.endswith("</w>"))]] = True

    def encode(words: list[str]) -> list[bytes]:
        texts = [" " + " ".join(words[i : i + together]) for i in range(0, len(words), together)]
        if not texts:
            return []
        ids = np.concatenate([np.array(e.ids, "<u4") for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)])
        edges, joined = np.flatnonzero(edge[ids]), ids.tobytes()
        bounds = [*(4 * edges).tolist(), len(joined)] if keeps_spaces else [0, *(4 * edges + 4).tolist()]
        return [joined[i:j] for i, j in pairwise(bounds)]

    return encode


def read_text(path: str) -> str:
    """A tokenizer file, read where the job starts and sent to the executors; its size is fixed."""
    with open(path, encoding="utf-8") as f:
        return f.read()

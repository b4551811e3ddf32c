"""Byte-pair encoding and decoding as streams with bounded memory.

A text is read from left to right and its tokens are given out as soon as
nothing further on can change them. Between words that is at the next space.
Inside an unbroken run it takes a number of further symbols that follows from
the merge list alone: see ``sufficient_lookahead``. Token ids turn back into
text through a decoder that holds at most one incomplete character.

Results equal those of the ``tokenizers`` library for the tokenizer files it
saves with a BPE model and a byte-level alphabet.
"""

from __future__ import annotations

import codecs
import json
import os
import re
import string
import unicodedata
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Characters with Unicode's White_Space property, for use in a pattern's set.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Characters handled at once, and the longest run of them without a space that is encoded whole.
STRETCH, RUN = 1 << 16, 1 << 12
#: Bytes that a task may spend on remembering the ids of words, and about what an entry needs besides its contents.
REMEMBERED, ENTRY = 96 << 20, 200
#: Characters of text that are turned into one batch of results, besides the last text's.
BATCH = 1 << 20


#: How byte-level tokenizers split a text into words.
BYTE_LEVEL_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def byte_alphabet() -> dict[str, int]:
    """The character that stands for each byte: printable Latin-1 for itself, the rest from U+0100 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def sufficient_lookahead(merges: Iterable[tuple[str, str]]) -> int:
    """Symbols beyond a token's end after which no later text can change it.

    Text that is added on the right changes a merge list's work only through
    chains: a merge across the edge of what was equal so far moves that edge left
    by its left part. The next link must rank lower, and its right part must
    begin with that left part. The longest such chain bounds the whole effect.
    """
    parts: dict[str, tuple[str, str]] = {}
    reach: dict[str, int] = {}
    for left, right in merges:
        if left + right in parts:
            raise ValueError(f"two merges make {left + right!r}")
        head, most = right, 0
        while head:
            most = max(most, reach.get(head, 0))
            head = parts[head][0] if head in parts else ""
        reach[left] = max(reach.get(left, 0), most + len(left))
        parts[left + right] = (left, right)
    return max(reach.values(), default=0)


class Encoder(dict):
    """Encodes texts piece by piece; as a dict it remembers the ids of words, as little-endian 32-bit bytes."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core
        from tokenizers import Tokenizer
        from tokenizers.models import BPE

        spec = json.loads(open(path, encoding="utf-8").read())
        self.library = Tokenizer.from_file(path)
        self.library.no_truncation()
        self.library.no_padding()
        merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in spec["model"]["merges"]]
        self.lookahead = sufficient_lookahead(merges)
        # The same merges for the inside of a run, where no symbol ends a word.
        self.inside = BPE(spec["model"]["vocab"], merges)
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special = {k: np.uint32(v).tobytes() for k, v in special.items()}
        self.split_special = re.compile("(" + "|".join(map(re.escape, special)) + ")") if special else None
        # With word ends, spaces leave no trace; else they belong to the word that follows.
        self.spaces_vanish = bool(spec["model"].get("end_of_word_suffix"))
        self.unusual = re.compile(r"[\x1c-\x1f]" if self.spaces_vanish else r"[\0\t\x0b-\r\x1c-\x1f\x85\xa0\u1680\u2000-\u3000]| [ \n]|\n[ \n]")
        self.words = re.compile(f"[^{SPACE}]+" if self.spaces_vanish else f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
        self.word_end = re.compile(f"(?<=[^{SPACE}])(?=[{SPACE}])")

        # Words seen lately, and those before them; each may fill half of the memory.
        self.remembered, self.older = 0, {}
        self.direct = self._direct(spec, special)
        self.letters = self._letters()

    @staticmethod
    def _direct(spec: dict, special: dict[str, int]):
        """A faster encoder with equal results, for the plain byte-level kind whose ids follow its merges; else None."""
        before, vocabulary = spec["pre_tokenizer"], spec["model"]["vocab"]
        made = [vocabulary[a + b] for a, b in (m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"])]
        plain = before["type"] == "ByteLevel" and before["use_regex"] and not before["add_prefix_space"] and not spec["normalizer"]
        if not plain or made != sorted(made):
            return None
        import tiktoken

        byte = byte_alphabet()
        ranks = {bytes(byte[c] for c in t): i for t, i in vocabulary.items() if t not in special}
        return tiktoken.Encoding("direct", pat_str=BYTE_LEVEL_WORDS, mergeable_ranks=ranks, special_tokens=special)

    def _letters(self) -> dict[int, str] | None:
        """What ASCII letters turn into, if each does so on its own and a run of them stays one piece; else None."""
        change = self.library.normalizer.normalize_str if self.library.normalizer else str
        table = str.maketrans({c: change(c) for c in string.ascii_letters})
        pieces = self.library.pre_tokenizer.pre_tokenize_str(change(string.ascii_letters))
        return table if [p for p, _ in pieces] == [string.ascii_letters.translate(table)] else None

    def __missing__(self, word: str) -> bytes:
        code = self.older.get(word)
        if code is None:
            code = b"".join(self.run(word))
        if len(word) <= RUN:
            size = 4 * len(word) + len(code) + ENTRY
            if self.remembered + size > REMEMBERED // 2:
                self.older = dict(self)
                self.clear()
                self.remembered = 0
            self.remembered += size
            self[word] = code
        return code

    def split(self, text: str) -> list[str]:
        """The text's words, with the spaces before them where those count."""
        if self.unusual.search(text):
            return self.words.findall(text)
        # The same by faster means, for texts with single spaces and line feeds alone.
        return text.split() if self.spaces_vanish else text.replace(" ", "\0 ").replace("\n", "\0\n").split("\0")

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text. Give texts in small groups; each is held with its ids."""
        if self.direct:
            whole = lambda t: np.asarray(self.direct.encode_to_numpy(t, allowed_special="all"), "<u4").tobytes()
            return [whole(t) if len(t) <= STRETCH else b"".join(self.stream(t)) for t in texts]
        return [b"".join(map(self.__getitem__, self.split(t)) if len(t) <= STRETCH else self.stream(t)) for t in texts]

    def stream(self, text: str) -> Iterator[bytes]:
        """The text's ids as little-endian 32-bit integers, in pieces of bounded size."""
        at = 0
        while at < len(text):
            end = self.word_end.search(text, at + STRETCH) if len(text) - at > STRETCH else None
            stretch = text[at : end.start()] if end else text[at:]
            at += len(stretch)
            if len(stretch) > 2 * STRETCH:  # holds a long run
                for word in self.words.finditer(stretch):
                    yield from self.run(word[0]) if len(word[0]) > RUN else [self[word[0]]]
            else:
                yield b"".join(map(self.__getitem__, self.split(stretch)))

    def run(self, text: str) -> Iterator[bytes]:
        """Ids of a word or a long run without inner spaces."""
        for part in self.split_special.split(text) if self.split_special else [text]:
            if part in self.special:
                yield self.special[part]
            else:
                yield from self._merge(self._symbols(part))

    def _symbols(self, text: str) -> Iterator[tuple[str, bool]]:
        """Stretches of byte-level symbols, and whether the word they belong to ends with them."""
        if self.letters and len(text) <= RUN and text.isascii() and text.isalpha():
            yield text.translate(self.letters), True
            return
        at = 0
        while at < len(text):
            cut = next((i for i in range(at + STRETCH, len(text)) if self._divisible(text[i - 4 : i + 4])), len(text))
            part = text[at:cut]
            if self.library.normalizer:
                part = self.library.normalizer.normalize_str(part)
            pieces = self.library.pre_tokenizer.pre_tokenize_str(part)
            for i, (piece, _) in enumerate(pieces):
                yield piece, i + 1 < len(pieces) or cut == len(text)
            at = cut

    @staticmethod
    def _divisible(near: str) -> bool:
        """Whether the middle lies inside one word, whatever stands further away."""
        letters = near.isalpha()
        signs = not any(c.isalnum() or c == "'" or unicodedata.category(c)[0] in "MC" for c in near)
        return len(near) == 8 and (letters or signs) and unicodedata.is_normalized("NFC", near)

    def _merge(self, symbols: Iterator[tuple[str, bool]]) -> Iterator[bytes]:
        """Ids of the symbols' tokens, as soon as the lookahead or a word's end settles them."""
        held = ""
        size = max(RUN, 4 * self.lookahead)
        for piece, ends in symbols:
            held += piece
            at = 0
            while len(held) - at > size:
                stable, ids = at + size - self.lookahead, []
                for token in self.inside.tokenize(held[at : at + size]):
                    if at + len(token.value) > stable:
                        break
                    ids.append(token.id)
                    at += len(token.value)
                yield np.array(ids, "<u4").tobytes()
            held = held[at:]
            if ends:
                yield np.array([t.id for t in self.library.model.tokenize(held)], "<u4").tobytes()
                held = ""


class Decoder:
    """Turns the ids of a ``tokenizers.Tokenizer`` back into text, piece by piece."""

    def __init__(self, library):
        vocabulary = library.get_vocab(with_added_tokens=True)
        tokens = [""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            tokens[i] = token
        if library.decoder is None:  # tokens are shown as they are, with a space between
            self.pieces = tokens
        else:
            byte = byte_alphabet()
            self.pieces = [bytes(byte[c] for c in t) if all(c in byte for c in t) else t.encode() for t in tokens]

    def stream(self, ids: Iterable[bytes]) -> Iterator[str]:
        pieces = self.pieces
        if pieces and isinstance(pieces[0], str):
            between = ""
            for part in ids:
                if part:
                    yield between + " ".join(map(pieces.__getitem__, np.frombuffer(part, "<u4").tolist()))
                    between = " "
            return
        state = codecs.getincrementaldecoder("utf-8")("replace")
        for part in ids:
            yield state.decode(b"".join(map(pieces.__getitem__, np.frombuffer(part, "<u4").tolist())))
        yield state.decode(b"", final=True)


def encode_documents(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Encodes every text and decodes it again: ``(doc_id, n_tokens, ids, decoded)``.

    ``ids`` holds little-endian unsigned 32-bit integers. A null text counts as
    empty and has no tokens. Other columns are dropped; repeated rows stay.
    """
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer)
        decoder = Decoder(encoder.library)
        for batch in batches:
            at, names, ids, texts, size = 0, batch.column(0), [], [], 0
            for row, text in enumerate(batch.column(1), 1):
                text = text.as_py() or ""
                ids += encoder.encode([text])
                texts.append("".join(decoder.stream(ids[-1:])))
                size += len(text)
                if size >= BATCH or row == len(batch):
                    yield pa.RecordBatch.from_arrays(
                        [names[at:row], pa.array([len(i) // 4 for i in ids], pa.int64()), pa.array(ids, pa.binary()), pa.array(texts, pa.string())],
                        ["doc_id", "n_tokens", "ids", "decoded"])
                    at, ids, texts, size = row, [], [], 0

    narrow = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return narrow.mapInArrow(work, "doc_id long, n_tokens long, ids binary, decoded string")

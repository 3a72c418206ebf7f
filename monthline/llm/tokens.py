"""Token ids of whole batches of texts, each distinct word encoded once."""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex

from monthline.llm import text

CACHED_WORDS = 600_000


def byte_names() -> dict[int, str]:
    """The character that byte-level tokenizers write for each byte: itself if it prints, else the next one from 256 on."""
    prints = [*range(33, 127), *range(161, 173), *range(174, 256)]
    return {x: chr(256 + i) for i, x in enumerate(sorted(set(range(256)).difference(prints)))}


@lru_cache(1)
def encoder(definition: str) -> Callable[[pa.Array], Iterator[bytes]]:
    """A function from a text column to each text's ids, as little-endian 32-bit integers.

    ``definition`` is the JSON text of a tokenizer.  If it drops white space, no
    piece of a text reaches beyond a word, so that a text's ids are those of its
    words, which a Python process remembers for later batches and tasks.  Texts for
    other tokenizers are encoded whole.  Nulls are empty texts.
    """
    from tokenizers import Tokenizer

    tokenizer, spec = Tokenizer.from_str(definition), json.loads(definition)
    split = (spec.get("pre_tokenizer") or {}).get("pretokenizers", [{}])[0]
    steps = [x["type"] for x in (spec.get("normalizer") or {}).get("normalizers", [])]
    by_word = split.get("behavior") == "Removed" and split.get("invert") and r"[^\s" in split["pattern"].get("Regex", "") and steps == ["NFC", "Replace", "Lowercase"]
    pieces = regex.compile(split["pattern"]["Regex"].replace(r"\s", r"\p{White_Space}") if by_word else "").findall
    special = regex.compile("|".join(regex.escape(x["content"]) for x in spec.get("added_tokens", [])) or "$.").search
    model, names = tokenizer.model, byte_names()
    marks: dict[str, list[int]] = {}
    known: dict[int, bytes] = {}

    def ids_of(word: str) -> list[int]:
        if "<" in word and special(word) or "Σ" in word:  # a capital sigma's lower case depends on who lowers it
            return tokenizer.encode(word, add_special_tokens=False).ids
        word = (word if word.isascii() else unicodedata.normalize("NFC", word)).lower()
        ids = []
        for piece in (word,) if word.isalpha() else pieces(word):
            if (found := marks.get(piece)) is None:
                plain = piece if piece.isascii() and piece.isprintable() else piece.encode().decode("latin-1").translate(names)
                found = [x.id for x in model.tokenize(plain)]
                if len(piece) < 3:
                    marks[piece] = found
            ids += found
        return ids

    def encode(column: pa.Array) -> Iterator[bytes]:
        for part in text.chunks(column):
            data = part.data.tobytes()
            if not by_word:
                cuts = part.bounds.tolist()
                yield from (np.array(tokenizer.encode(data[a:b].decode(), add_special_tokens=False).ids, "<u4").tobytes() for a, b in zip(cuts, cuts[1:]))
                continue
            if len(known) > CACHED_WORDS:
                known.clear()
                marks.clear()
            found = text.words(part, fold_case=False)
            distinct, at, word = np.unique(found.hash, return_index=True, return_inverse=True)
            keys = distinct.tolist()
            for key, a, b in zip(keys, found.start[at].tolist(), found.end[at].tolist()):
                if key not in known:
                    known[key] = np.array(ids_of(data[a:b].decode()), "<u4").tobytes()
            ids = [known[x] for x in keys]
            size = np.array([len(x) for x in ids], np.int64) // 4
            flat, first = np.frombuffer(b"".join(ids), "<u4"), np.cumsum(size) - size
            ends = np.concatenate([[0], np.cumsum(size[word])])
            ids = flat[np.arange(ends[-1]) + np.repeat(first[word] - ends[:-1], size[word])].tobytes()
            cuts = (4 * ends[found.of]).tolist()
            yield from (ids[a:b] for a, b in zip(cuts, cuts[1:]))

    return encode

"""Round trips of chat formatting, token ids, token files and web archives, on made-up rows."""

import base64
import hashlib
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from transitlag.llm import bpe, captures, chat, token_files

FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]
# Made up: fragments that tokenizers treat in special ways.
PIECES = ["a", "th", "e", " ", "  ", "\n", "\t", "'s", "'re", "é", "é", "İ", "Σ", "中文", "한", "12", "½", "<|endoftext|>", "<|", "\x1c", "\x85",
          "　", "🙂", "===", "\x00", "ing"]


def path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("name", FILES)
@pytest.mark.parametrize("stretch,run", [(1 << 16, 1 << 12), (50, 20)])
def test_ids_and_text_equal_the_library(name, stretch, run, monkeypatch):
    monkeypatch.setattr(bpe, "STRETCH", stretch)
    monkeypatch.setattr(bpe, "RUN", run)
    library, encoder = Tokenizer.from_file(path(name)), bpe.Encoder(path(name))
    decoder = bpe.Decoder(library)
    pick = random.Random(4)
    texts = ["", "x" * 9000, " " * 500, *("".join(pick.choices(PIECES, k=pick.choice([3, 40, 300]))) for _ in range(400))]
    for text in texts:
        ids = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode([text])[0], "<u4").tolist() == ids
        parts = list(encoder.stream(text))
        assert np.frombuffer(b"".join(parts), "<u4").tolist() == ids
        assert "".join(decoder.stream(parts)) == library.decode(ids, skip_special_tokens=False)


def test_short_words_are_merged_as_long_runs_are(monkeypatch):
    encoder, merged = bpe.Encoder(path(FILES[0])), []
    merge = encoder._merge
    monkeypatch.setattr(encoder, "_merge", lambda symbols: merge(merged.append(held := list(symbols)) or iter(held)))
    ids = encoder.encode(["one two one", "x" * 9000])
    assert [sum(len(piece) for piece, _ in symbols) for symbols in merged] == [3, 3, 9000]
    assert np.frombuffer(ids[0], "<u4").tolist() == encoder.library.encode("one two one", add_special_tokens=False).ids


def test_memory_for_words_is_bounded_by_bytes(monkeypatch):
    monkeypatch.setattr(bpe, "REMEMBERED", 100_000)
    encoder, pick = bpe.Encoder(path(FILES[0])), random.Random(2)
    for _ in range(30):
        text = " ".join("".join(pick.choices("abcdefgh", k=pick.choice([5, 3000]))) for _ in range(20))
        assert np.frombuffer(encoder.encode([text])[0], "<u4").tolist() == encoder.library.encode(text, add_special_tokens=False).ids
        assert sum(4 * len(w) + len(i) + bpe.ENTRY for w, i in encoder.items()) <= encoder.remembered <= 100_000


def test_encoded_rows(spark, monkeypatch):
    monkeypatch.setattr(bpe, "BATCH", 50)
    rows = [(i, f"text {i} " * (i % 9), "clash") for i in range(40)] + [(None, "no id", None), (3, None, None), (3, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(3)
    library = Tokenizer.from_file(path(FILES[0]))
    want = [(i, library.encode(t or "", add_special_tokens=False).ids) for i, t, _ in rows]
    found = bpe.encode_documents(docs, path(FILES[0])).collect()
    assert sorted((str(r.doc_id), np.frombuffer(r.ids, "<u4").tolist(), r.decoded) for r in found) == sorted((str(i), ids, library.decode(ids)) for i, ids in want)
    assert bpe.encode_documents(docs.limit(0), path(FILES[0])).count() == 0


def test_token_files_hold_every_document_in_order(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(token_files, "FRAME", 300)
    rows = [(i, f"text {i} " * (i % 40), "clash") for i in range(120)] + [(None, None, None), (7, "again", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, at string").repartition(4)
    found = token_files.token_stream(docs, path(FILES[1]), 2).collect()
    library, start = Tokenizer.from_file(path(FILES[1])), 0
    for r in sorted(found, key=lambda r: r.start):
        assert r.start == start
        start += r.n_tokens
    got = sorted((str(r.doc_id), np.frombuffer(r.ids, "<u4").tolist()) for r in found)
    assert got == sorted((str(i), [*library.encode(t or "", add_special_tokens=False).ids, 2]) for i, t, _ in rows)
    assert token_files.token_stream(docs.limit(0), path(FILES[1]), 2).count() == 0


def test_damaged_frames_are_noticed(tmp_path):
    from transitlag.llm.files import new_file, open_file

    with new_file(str(tmp_path), ".zst") as (name, out):
        writer = token_files.FrameWriter(out)
        writer.write(bytes(range(256)) * 9)
        writer.close()
    reader = token_files.FrameReader(open_file(name))
    assert b"".join(reader.read(250, 10)) == bytes([250, 251, 252, 253, 254, 255, 0, 1, 2, 3])
    reader.checks, reader.last = reader.checks + 1, (-1, b"")
    with pytest.raises(ValueError):
        list(reader.read(0, 1))


def test_conversations_come_back(spark):
    # Made up: messages that imitate the template's own markers.
    talks = {1: [("user", "hi <|end|>"), ("assistant", "<\\|next|> <"), ("assistant", ""), ("assistant", "b\\")],
             2: [("", "<|turn|>x<|text|>")], 3: [("assistant", None), (None, "中<|")]}
    rows = [(c, i, r, t, "clash") for c, ms in talks.items() for i, (r, t) in enumerate(ms)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, ms string").repartition(3)
    back = {r.conv_id: r for r in chat.parse_conversations(chat.format_conversations(turns)).collect()}
    for c, ms in talks.items():
        assert [tuple(m) for m in back[c].messages] == [(r or "", t or "") for r, t in ms]
        assert back[c].loss_text == "".join(t or "" for r, t in ms if r == "assistant")
    assert back[1].formatted.count(chat.TURN) == 2
    assert chat.conversation_digests(turns.limit(0)).count() == 0


def test_runs_merge_in_order():
    pick = random.Random(2)
    for _ in range(200):
        runs = [sorted(pick.randrange(9) for _ in range(pick.randrange(6))) for _ in range(pick.randrange(9))]
        assert list(captures.merge_runs(runs)) == sorted(x for r in runs for x in r)


def test_archives_give_back_every_page(spark):
    rows = [(i, f"http://{'ab'[i % 2]}.example.org/{i % 3}#x", ["same", None, "é\r\n\r\n", f"p{i}"][i % 4], 5) for i in range(40)]
    rows += [(3, None, "same", 5), (None, "not a url\r\n", "same", 5)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, offset int").repartition(3)
    found = captures.archived_captures(pages).collect()
    first = {}
    for i, _, html, _ in rows:
        first[html or ""] = min(first.get(html or "", 1 << 60), 1 << 60 if i is None else i)
    want = []
    for i, _, html, _ in rows:
        data, response = (html or "").encode(), first[html or ""] == i
        want.append((i, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(), "response" if response else "revisit", None if response else first[html or ""]))
    assert sorted(map(repr, want)) == sorted(repr((r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to)) for r in found)
    keys = [(r.url_key.encode(), r.captured_at, -1 if r.page_id is None else r.page_id) for r in found]
    assert keys == sorted(keys)
    assert captures.archived_captures(pages.limit(0)).count() == 0

"""The digests that whole-table jobs return, worked out again from the operators' inputs."""

import hashlib
import zlib

import numpy as np
import pytest

from payguard.llm import jobs
from payguard.llm.tokenize import tokenizer_path
from tests.llm.rows import documents, held, prose


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("tables")
    documents(spark, [prose(s, 60) for s in range(20, 40)]).write.parquet(f"{path}/documents.parquet")
    items = [(0, prose(2, 30)), (1, "lamp stone"), (2, None)]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    pages = [(1, "https://www.Example.com/en/a?b", "<article><p>" + "Some text here. " * 9 + "</p></article>"),
             (2, "http://shop.net/es/", None), (3, None, "")]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{path}/pages.parquet")
    return str(path)


def rows_of(spark, folder, job):
    found = job(spark, folder).collect()
    assert len({r[0] for r in found}) <= len(found)
    return {r[0]: r for r in found}


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_token_digests(spark, folder):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    texts = held(spark.read.parquet(f"{folder}/documents.parquet"))
    library = SentencePieceProcessor(model_file=tokenizer_path("piece_bpe_32k.model"))
    for doc_id, row in rows_of(spark, folder, jobs.piece_round_trips).items():
        ids = library.encode(texts[doc_id])
        assert row == (doc_id, len(ids), sha(",".join(map(str, ids))), sha(library.decode(ids)))
    plain, start = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json")), 0
    for doc_id, row in sorted(rows_of(spark, folder, jobs.token_file_documents).items()):
        ids = np.array([*plain.encode(texts[doc_id], add_special_tokens=False).ids, 0], "<u4")
        assert row == (doc_id, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    plain, pieces = Tokenizer.from_file(tokenizer_path("word_bpe_49k.json")), {}
    for row in jobs.packed_sequences(spark, folder).collect():
        ids = np.array([*plain.encode(texts[row.doc_id], add_special_tokens=False).ids, 2], "<u4")
        assert row.ids_crc32 == zlib.crc32(ids[row.start:row.start + row.length].tobytes()) and row.doc_tokens == len(ids)
        pieces[row.doc_id] = pieces.get(row.doc_id, 0) + row.length
    assert pieces.keys() == texts.keys()


def test_text_digests(spark, folder):
    texts = held(spark.read.parquet(f"{folder}/documents.parquet"))
    for doc_id, row in rows_of(spark, folder, jobs.document_shards).items():
        data = texts[doc_id].encode()
        assert (row["size"], row.text_crc32, row.law, row.grown_shard) == (len(data) + 16, zlib.crc32(data), "bytes", None)
    found = rows_of(spark, folder, jobs.repeated_passages)
    whole = {i: r for i, r in found.items() if not r.n_removed}
    assert all(r.kept_sha256 == sha(texts[i]) and r.n_spans == 0 for i, r in whole.items())
    assert 10 < len(whole) < len(found) == len(texts)
    found = rows_of(spark, folder, jobs.benchmark_overlap)
    assert all(r.contaminated == (r.n_hit > 0) and (r.n_items > 0) == r.contaminated for r in found.values())
    assert {r.items_sha256 for r in found.values()} <= {sha(s) for s in ("", "0", "1", "0,1")}
    found = rows_of(spark, folder, jobs.near_duplicate_groups)
    assert found[0].fingerprint == "0" * 16 and found[5].component_id == 4


def test_page_jobs(spark, folder):
    found = rows_of(spark, folder, jobs.url_verdicts)
    assert [tuple(found[i])[1:5] for i in (1, 2, 3)] == [
        ("www.example.com", "/en/a", "www.example.com/en/", "allow"), ("shop.net", "/es/", "net/es/", "block"),
        ("", "", None, "allow")]
    found = rows_of(spark, folder, jobs.page_texts)
    text = ("Some text here. " * 9).strip()
    assert [(found[i].text, found[i].n_chars) for i in (1, 2, 3)] == [(text, len(text)), ("", 0), ("", 0)]

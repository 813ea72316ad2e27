import os
import tempfile

import numpy as np
import pytest

from metricguard.llm.mixing import mix, mixture
from metricguard.llm.token_files import END_ID, WordIds, pack, read_token_files, unpack, write_token_files


def test_packing_round_trip():
    rng = np.random.default_rng(0)
    for count in (0, 1, 4, 1001):
        values = (rng.integers(0, 2**32, count) >> rng.integers(0, 32, count)).astype(np.uint32)
        assert (unpack(*pack(values), count) == values).all()


def test_token_files_hold_the_tokenizer_s_ids(spark, documents):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["Don't stop, it's 12.5 % ÉTÉ!", None, "", "<|endoftext|> <|ENDOFTEXT|> a.b", "漢字 é İ", "word " * 4000]
    folder = tempfile.mkdtemp(prefix="run-") + "/tokens"
    write_token_files(documents(list(enumerate(texts))).repartition(3), folder, path)
    tokenizer, start = Tokenizer.from_file(path), 0
    for row, text in zip(read_token_files(spark, folder).orderBy("doc_id").collect(), texts, strict=True):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [END_ID]
        assert (row["start"], row["n_tokens"], np.frombuffer(row["ids"], "<u4").tolist()) == (start, len(ids), ids)
        start += len(ids)


def test_a_repeated_word_is_looked_up_once():
    class Counted(WordIds):
        asked = []

        def __getitem__(self, piece):
            self.asked.append(piece)
            return super().__getitem__(piece)

    words = Counted(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    words.asked.clear()
    ids, lengths = words.encode(["tree house tree", None, "house tree"])
    assert words.asked.count(b"tree") == words.asked.count(b"house") == 1
    assert lengths.tolist() == [4, 1, 3] and ids[0] == ids[2] == ids[6]


def test_no_documents_give_empty_token_files(spark, documents, scratch):
    write_token_files(documents([]), f"{scratch}/tokens", os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    assert read_token_files(spark, f"{scratch}/tokens").collect() == []


def test_mix_comes_near_its_targets(spark):
    rows = [(i, source, "w " * (1 + i % 7)) for source, n in (("a", 90), ("b", 3000), (None, 2000)) for i in range(n)]
    rows += [(-1, "empty", None), (-2, "empty", "")]
    found = mix(spark.createDataFrame(rows, "doc_id long, source string, text string")).collect()
    assert len(found) == len(rows)
    totals = {}
    for row in found:
        assert 0 <= row["copies"] <= 2
        taken = totals.setdefault((row["source_size"], row["target"]), [0])
        taken[0] += row["copies"] * row["size"]
    assert sum(target for _, target in totals) == pytest.approx(1.5 * sum(size for size, _ in totals))
    assert all(abs(taken[0] - target) <= 40 and target <= 2 * size for (size, target), taken in totals.items())


def test_mixture_keeps_columns(documents):
    docs = documents([(1, "a b"), (2, "c d"), (3, None)])
    assert mixture(docs).columns == docs.columns
    assert mixture(documents([])).collect() == []

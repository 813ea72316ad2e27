import random
import re

import pytest

from metricguard.llm.licences import NOTICES, PHRASES, find_licences, licences_of_documents


def split(text):
    lower = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def phrases_in(text):
    """(n_words, n_base, first, last, labels) by trying every phrase at every word."""
    words = split(text)
    places = [(i, label) for i in range(len(words)) for phrase, label in PHRASES.items()
              if words[i:i + len(phrase.split())] == phrase.split()]
    starts = [i for i, _ in places]
    return (len(words), len(places), min(starts, default=None), max(starts, default=None),
            ",".join(sorted({label for _, label in places})))


FILLER = "of the software and license under public general gnu cc by mit apache version".split()


def test_phrases_match_brute_force(spark, documents):
    rng = random.Random(1)
    texts = [" ".join(rng.choices(FILLER, k=rng.choice([0, 1, 2, 9, 300]))) for _ in range(200)]
    texts += [None, "", "mit", "MIT\nLicense", "CC-BY", "cc by cc by", "émit license", "x " * 70000 + "apache license " + "y " * 70000 + "mit license"]
    texts += texts[:5]
    got = {}
    for r in find_licences(documents(list(enumerate(texts)))).collect():
        got[r["doc_id"]] = (r["n_words"], r["n_base"], r["first_word"], r["last_word"], r["base_labels"])
        assert set(filter(None, r["base_labels"].split(","))) <= set(r["labels"].split(","))
        assert r["score"] == 1.0 if r["n_base"] else 0 <= r["score"] <= 1
    assert got == {i: phrases_in(text) for i, text in enumerate(texts)}


@pytest.mark.parametrize("change", ["none", "one word more", "one word less"])
def test_notices_inside_other_text(spark, documents, change):
    rows, labels = [], []
    for notice, label in NOTICES.items():
        words = split(notice)
        if change != "none":
            if len(words) < 12:
                continue
            words = words[:5] + (["here"] if change == "one word more" else []) + words[5 + (change == "one word less"):]
        rows.append((len(rows), "Something else. " * 50 + " ".join(words) + ". And more of the same."))
        labels.append(label)
    found = find_licences(documents(rows)).collect()
    assert all(labels[r["doc_id"]] in r["labels"].split(",") for r in found) and len(found) == len(rows)


def test_versions_are_told_apart(spark, documents):
    texts = ["Licensed under CC BY-NC 4.0.", "This work is licensed under the GNU General Public License, version 3.",
             "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
             "a license under which the general public may use the software for free"]
    got = {r["doc_id"]: r["labels"] for r in find_licences(documents(list(enumerate(texts)))).collect()}
    assert got == {0: "cc-by,cc-by-nc-4.0", 1: "gpl,gpl-3.0", 2: "cc-by-sa-4.0", 3: ""}


def test_whole_table(spark, tables_dir):
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{tables_dir}/documents.parquet").collect()}
    got = {r["doc_id"]: tuple(r)[1:6] for r in licences_of_documents(spark, tables_dir).collect()}
    assert got == {i: phrases_in(text) for i, text in texts.items()}
    assert find_licences(spark.read.parquet(f"{tables_dir}/documents.parquet").limit(0)).count() == 0

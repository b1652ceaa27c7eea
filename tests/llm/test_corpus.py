"""Corpus operators on small made-up rows, against the libraries, brute force or exact round trips."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfwise.llm import (line_chunks, near_duplicates, packing, private_data, repetition, sentence_pieces, token_counts,
                           token_files, toxicity, vector_graph)

FOLDER = os.environ["TOKENIZER_DIR"]
PIECES = os.path.join(FOLDER, "piece_bpe_32k.model")
PARTS = [" ", "  ", "\n", "\t", "a", "the", "er", "▁", "é", "é", "中文", "🙂", "12", "<s>", "'s", ",", "...", "İ", "aaaa"]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    odd = ["".join(rng.choices(PARTS, k=rng.randint(1, 14))) for _ in range(300)]
    return [None, "", " ", "a", "a", "word " * 3000, "x" * 20_000, *odd]


@pytest.fixture(scope="module")
def docs(spark, texts):
    # columns named like the operators' own must pass through or be left alone
    rows = [(i, text, "kept by the caller", i) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, removed_chunks string, n long").repartition(3)


def library(texts):
    import sentencepiece
    model = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    return [model.encode(text or "") for text in texts], model


def test_sentence_pieces_match_the_library(docs, texts):
    ids, model = library(texts)
    got = docs.select("doc_id", sentence_pieces.encode_and_decode(F.col("text"), PIECES).alias("c")).orderBy("doc_id").collect()
    assert [r.c.ids for r in got] == ids
    assert [r.c.decoded for r in got] == [model.decode(x) for x in ids]


def test_token_counts_match_the_library(docs, texts):
    got = docs.select("doc_id", token_counts.count_tokens(F.col("text"), PIECES).alias("n")).orderBy("doc_id").collect()
    assert [r.n for r in got] == list(map(len, library(texts)[0]))


def test_long_runs_of_spaces_are_counted_as_the_library_does():
    made = [start + " " * n + end for n in (*range(1, 150), 1000, 1_000_000)
            for start, end in (("", ""), ("a", "the b"), ("", "\u00e9\n"))]
    assert token_counts.counter(PIECES).count(made) == list(map(len, library(made)[0]))


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_files_give_back_the_ids(spark, docs, texts, tmp_path, name):
    from tokenizers import Tokenizer
    tool = Tokenizer.from_file(os.path.join(FOLDER, name))
    want = [tool.encode(text or "", add_special_tokens=False).ids + [2] for text in texts]
    token_files.write_token_files(docs, os.path.join(FOLDER, name), 2, str(tmp_path / "files"))
    got = token_files.read_token_files(spark, str(tmp_path / "files")).orderBy("doc_id").collect()
    assert [np.frombuffer(r.ids, "<u4").tolist() for r in got] == want
    assert [r.start for r in got] == [0, *np.cumsum([len(x) for x in want])[:-1].tolist()]


def test_numbers_of_many_documents_are_packed_together():
    sizes = np.array([1, 4, 0, 7, 2, 3])
    values = np.array([0, 255, 256, 65_535, 65_536, 2**24 - 1, 2**24, 2**32 - 1, *range(250, 259)], np.uint32)
    control, data = token_files.pack_numbers(values, sizes)
    assert [len(x) for x in control.to_pylist()] == [1, 1, 0, 2, 1, 1]
    assert data[0].as_py() == b"\0" and data[1].as_py() == b"\xff\0\1\xff\xff\0\0\1"
    assert token_files.unpack_numbers(control, data, sizes).tolist() == values.tolist()
    assert token_files.unpack_numbers(control[3:4], data[3:4], sizes[3:4]).tolist() == values[5:12].tolist()


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_words_encoded_together_match_the_library(name):
    from shelfwise.llm.word_tokens import WordEncoder
    tool, pick = WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], name)), random.Random(5)
    parts = [*"ab Zé'sİßµ  \n\t.,!1२́中ก็ΣςĠª", " the", " don't", "</w>", "<|endoftext|>", " Ġa"]
    texts = ["".join(pick.choices(parts, k=pick.randint(0, 60))) for _ in range(3000)]
    expected = [np.array(x.ids, "<u4").tobytes() for x in tool.tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert tool.encode(texts) == expected


def test_byte_level_ids_match_the_library():
    from shelfwise.llm.word_tokens import ByteEncoder, encoder
    tool, pick = encoder(os.path.join(FOLDER, "byte_bpe_50k.json")), random.Random(6)
    parts = [*"ab Zé'sİßµ  \n\t\r\x1c\x85.,!1२́中ก็👍ª", " the", " don't", "<|endoftext|>", "\u3000"]
    texts = ["".join(pick.choices(parts, k=pick.randint(0, 60))) for _ in range(3000)]
    texts += ["\n" * 2_000_000 + "b"]  # more white space than one match can hold
    library_ids = tool.words.tokenizer.encode_batch(texts, add_special_tokens=False)
    assert isinstance(tool, ByteEncoder)
    assert tool.encode(texts) == [np.array(x.ids, "<u4").tobytes() for x in library_ids]


def test_packing_leaves_no_gap_and_no_overflow(docs):
    pieces = packing.cut_documents(docs, os.path.join(FOLDER, "byte_bpe_50k.json"), 2, 64)
    got = packing.pack(pieces.drop("ids"), 64).toPandas().sort_values(["sequence_id", "offset"])
    by = got.groupby("sequence_id")["length"]
    assert (by.cumsum() - got["length"] == got["offset"]).all() and by.sum().max() <= 64
    assert got["sequence_id"].nunique() <= -(-got["length"].sum() // 64) + 1


def test_near_duplicates_match_brute_force(spark):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(40)]
    base = [rng.choices(words, k=n) for n in (1, 2, 5, 12, 60, 130, 300)]
    made = [None, "", " \n ", "One", "one"]
    for text in base * 12:
        text = list(text)
        for _ in range(rng.randint(0, 1 + len(text) // 14)):
            text[rng.randrange(len(text))] = rng.choice(words)
        made.append(" ".join(text))
    sets = []
    for text in made:
        found = (text or "").lower().split()
        sets.append(frozenset(zip(found, found[1:])) if len(found) > 1 else frozenset([tuple(found)] if found else []))
    label = list(range(len(made)))
    for i in range(len(made)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = [new if x == old else x for x in label]
    rows = spark.createDataFrame(list(enumerate(made)), "doc_id long, text string")
    got = near_duplicates.near_duplicate_groups(rows, words=2).orderBy("doc_id").collect()
    assert [r.n_shingles for r in got] == list(map(len, sets))
    assert [r.component_id for r in got] == label


def test_near_duplicate_stage_keeps_rows_without_id_and_one_of_equal_rows(spark):
    import corpus_pipeline
    text = " ".join(f"w{i}" for i in range(30))
    rows = [(1, text), (1, text), (2, text), (None, text), (None, "no id"), (3, "another text")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = [tuple(r) for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()]
    assert sorted(got, key=str) == sorted([(1, text), (3, "another text"), (None, text), (None, "no id")], key=str)


def test_many_different_near_copies_of_a_long_text_are_one_group(spark):
    rng = random.Random(4)
    text = [f"w{i}" for i in range(300)]
    made = []
    for i in range(400):
        copy = list(text)
        for at in rng.sample(range(300), 6):
            copy[at] = f"own{i}x{at}"
        made.append((i, " ".join(copy)))
    made += [(i, " ".join(f"other{i}x{j}" for j in range(300))) for i in range(400, 410)]
    got = near_duplicates.near_duplicate_groups(spark.createDataFrame(made, "doc_id long, text string"), words=2).collect()
    assert {r.doc_id: r.component_id for r in got} == {i: 0 if i < 400 else i for i in range(410)}


def test_personal_data_and_disclosing_words(spark):
    # made-up people, numbers and addresses
    rows = [(i, f"{filler} Zanzibart wrote from jo@mail.example.com {filler}") for i, filler in enumerate(
        ["alpha beta", "gamma delta", "omega sigma", "kappa theta"])]
    rows += [(9, "at 10.0.0.255 or 10.0.0.256, card 4111 1111 1111 1111, call +1 (212) 555-0100"), (10, None), (11, "")]
    rows += [(i, "they wrote from home") for i in range(20, 60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    clean = {r.doc_id: r.text for r in private_data.sanitise(docs).collect()}
    assert clean[0] == "alpha beta [TERM] wrote from [EMAIL] alpha beta"
    assert clean[9] == "at [IP] or 10.0.0.256, card [CARD], call [PHONE]"
    assert clean[10] is None and clean[11] == "" and clean[20] == "they wrote from home"


def test_disclosing_words_go_wherever_they_stand(spark):
    # made-up person and address
    far = "they wrote from home " * 10
    rows = [(i, f"Zanzibart {filler} jo@mail.example.com {far}and zanzibart") for i, filler in enumerate(
        ["alpha", "gamma", "omega", "kappa"])]
    rows += [(5, "Only Zanzibart, not Zanzibarts"), (None, "ZANZIBART")] + [(i, far) for i in range(20, 60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    clean = {r.doc_id: r.text for r in private_data.sanitise(docs).collect()}
    assert clean[0] == f"[TERM] alpha [EMAIL] {far}and [TERM]"
    assert clean[5] == "Only [TERM], not Zanzibarts" and clean[None] == "[TERM]" and clean[20] == far


def test_repeated_passages_go_and_rows_stay(spark, docs, texts):
    passage = "\n".join(f"{i} a line that several documents hold in common" for i in range(8))
    rows = spark.createDataFrame([(0, f"own start\n{passage}\nown end"), (1, f"other start\n\n{passage}\nother end"), (2, None)],
                                 "doc_id long, text string")
    got = {r.doc_id: r.text for r in line_chunks.remove_repeated_passages(rows).collect()}
    assert got[0] == f"own start\n{passage}\nown end" and got[2] is None
    assert got[1].startswith("other start") and got[1].endswith("other end") and len(got[1]) < len(passage) / 2
    kept = line_chunks.remove_repeated_passages(docs).orderBy("doc_id").collect()
    assert [r.text for r in kept] == texts


def test_passages_inside_lines_and_of_few_short_lines_go(spark):
    made = []
    for case in range(40):
        lines, chars = [(3, 110), (5, 70), (6, 40), (2, 160)][case % 4]
        passage = [f"case {case} part {i} ".ljust(chars - 1, "abcdefgh"[i]) + "." for i in range(lines)]
        joined = " ".join(passage) if case % 8 < 4 else "\n\n".join(passage)
        between = " " if case % 8 < 4 else "\n"
        made += [(2 * case + i, f"Own start {case} {i}.{between}{joined}{between}Own end {case} {i}.") for i in range(2)]
    rows = spark.createDataFrame(made + [made[1], (1, "another text with the id")], "doc_id long, text string")
    got = line_chunks.remove_repeated_passages(rows).collect()
    texts = dict(made)
    assert len(got) == 82 and (1, "another text with the id") in {(r.doc_id, r.text) for r in got}
    for r in got:
        if r.doc_id % 2 == 0:
            assert r.text == texts[r.doc_id]
        elif r.text != "another text with the id":
            assert r.text.split() == f"Own start {r.doc_id // 2} 1. Own end {r.doc_id // 2} 1.".split()


def test_repeated_lines_leave_one_and_odd_column_names_stay(spark):
    text = "A start of its own.\n" + "the same short line\n" * 30 + "An end of its own."
    rows = spark.createDataFrame([(1, text, 5, 6)], "doc_id long, text string, `a.b` int, runs int")
    got = line_chunks.remove_repeated_passages(rows).collect()[0]
    assert got.text == "A start of its own.\nthe same short line\nAn end of its own."
    assert got.removed_chunks == 29 and got["a.b"] == 5 and got["runs"] == 6


def test_quality_rules(spark):
    clean = " ".join(f"word{i}" for i in range(50))
    rows = spark.createDataFrame([(0, clean, "x"), (1, "too short", "x"), (2, "again and again " * 30, "x"), (3, None, "x"),
                                  (4, clean.replace(" ", " ### "), "x")], "doc_id long, text string, profile string")
    assert [tuple(r) for r in repetition.keep_good_documents(rows).collect()] == [(0, clean, "x")]


def test_nearest_vectors_reach_the_recall(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(1500, 16)).astype(np.float32)
    vectors[700:760] = vectors[5]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(9001, None), (9002, [0.0] * 16), (9003, [float("nan")] * 16)]
    table = spark.createDataFrame(rows, "vec_id long, vector array<float>").where(vector_graph.usable(F.col("vector")))
    assert table.count() == 1500
    got = vector_graph.search_index(vector_graph.build_index(table, 10), table.where("vec_id % 20 = 0"), 10).toPandas()
    exact = vectors.astype(float) @ vectors.astype(float).T
    hits = 0
    for query, found in got.groupby("query_id"):
        best = [i for i in np.lexsort((np.arange(1500), -exact[query])) if i != query][:10]
        hits += len(set(best) & set(found["vec_id"]))
    assert hits >= 0.9 * 10 * got["query_id"].nunique() and got["query_id"].nunique() == 75


def test_toxicity_finds_the_offending_sentence(spark):
    rng = random.Random(2)
    fillers = [f"word{i}" for i in range(60)]
    made = []
    for i in range(600):
        parts = [" ".join(rng.choices(fillers, k=6)) for _ in range(4)]
        if i % 4 == 0:
            parts[rng.randrange(4)] += " dreadful"  # stands for an insult
        made.append((i, ". ".join(parts), int(i % 4 == 0)))
    rows = spark.createDataFrame(made, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(rows.select("doc_id", "text"), rows.where("doc_id < 400").select("doc_id", "toxic"))
    held = rows.where("doc_id >= 400").withColumn("found", toxicity.toxicity(F.col("text"), model)).collect()
    assert sum((r.found.score >= 0.5) == bool(r.toxic) for r in held) >= 0.95 * len(held)
    spans = [r.text[s.start:s.end] for r in held for s in r.found.offending]
    assert spans and sum("dreadful" in s for s in spans) >= 0.95 * len(spans)


def test_empty_tables(spark, tmp_path):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicates.near_duplicate_groups(none).count() == 0
    assert private_data.sanitise(none).count() == 0
    assert line_chunks.remove_repeated_passages(none).count() == 0
    assert repetition.keep_good_documents(none).count() == 0
    tool = os.path.join(FOLDER, "byte_bpe_50k.json")
    assert packing.pack(packing.cut_documents(none, tool, 2, 64), 64).count() == 0
    token_files.write_token_files(none, tool, 2, str(tmp_path / "files"))
    assert token_files.read_token_files(spark, str(tmp_path / "files")).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, vector array<float>")
    assert vector_graph.search_index(vector_graph.build_index(vectors, 5), vectors, 5).count() == 0

"""Each text operator against a plain statement of what it returns, on odd and empty tables."""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import re
import time
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from issueloom.llm import boilerplate, chat, exactdups, hmm, mixing, ngramjoin, packing, quality, repeats, saved, suffixarray, textbatch, tokens, urlfilter

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def by_id(df) -> dict:
    return {row["doc_id"]: row for row in df.collect()}


def test_exact_duplicates(odd_documents, odd_texts):
    groups: dict[str, list[int]] = {}
    for n, text in odd_texts.items():
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append(n)
    found = by_id(exactdups.find_exact_duplicates(odd_documents))
    for plain, ids in groups.items():
        keep = min(ids, key=lambda n: (-len(odd_texts[n] or ""), n))
        for n in ids:
            assert found[n].asDict() == {"doc_id": n, "keep_id": keep, "group_size": len(ids), "kept": n == keep,
                                         "text_sha256": hashlib.sha256(plain.encode()).hexdigest()}


def test_repeated_passages(odd_documents, odd_texts):
    seen: set[bytes] = set()
    found = by_id(repeats.remove_repeats(odd_documents))
    for n, text in sorted(odd_texts.items()):
        data = (text or "").encode()
        strings = [data[i: i + 50] for i in range(len(data) - 49)]
        gone = np.zeros(len(data), bool)
        for i, string in enumerate(strings):
            if string in seen:
                gone[i: i + 50] = True
        seen |= set(strings)
        assert bytes(found[n].kept) == bytes(np.frombuffer(data, np.uint8)[~gone])
        assert (found[n].n_removed, found[n].n_spans) == (gone.sum(), (np.diff(gone.astype(int), prepend=0) == 1).sum())


def test_parts_of_a_batch_hold_little_text():
    texts = ["a" * 300, None, "", "ż" * 900, *["b" * 100] * 50, None]
    batches = [pa.RecordBatch.from_pydict({"n": list(range(len(texts))), "text": pa.array(texts, pa.string())})] * 2
    parts = list(textbatch.text_parts(iter(batches), 1000))
    assert [x for part in parts for x in part["text"].to_pylist()] == texts * 2
    assert [x for part in parts for x in part["n"].to_pylist()] == [*range(len(texts))] * 2
    # only a text that is larger by itself makes a larger part
    assert all(len(part) == 1 or sum(len((x or "").encode()) for x in part["text"].to_pylist()) <= 1000 for part in parts)


def test_filter_of_shared_names_fits_the_texts(spark):
    """A few repeated passages need no filter of the size that a large table needs, and all are found."""
    texts = [" ".join(f"w{n % 40}x{i}" for i in range(60)) for n in range(80)]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    shared = repeats.shared_names(documents)
    assert shared.nbytes < 100_000
    data = np.frombuffer(texts[0].encode(), np.uint8)
    names = repeats.named_stretches(data, np.array([0, len(data)]))[3]
    assert repeats._is_shared(names, shared).all()


def test_filter_stops_names_of_single_documents(spark, monkeypatch):
    """A filter with room for 32,768 names has 1,200 of them and lets few others pass."""
    monkeypatch.setattr(repeats, "FILTER_BITS", 15)
    chance = np.random.RandomState(5)
    common, single = ("".join(chance.choice(list("abcdefghij "), 20_000)) for _ in range(2))
    documents = spark.createDataFrame([(1, common), (2, common), (3, single)], "doc_id long, text string")
    shared = repeats.shared_names(documents)
    passing = []
    for text in (common, single):
        data = np.frombuffer(text.encode(), np.uint8)
        passing.append(repeats._is_shared(repeats.named_stretches(data, np.array([0, len(data)]))[3], shared).mean())
    assert passing[0] == 1
    assert passing[1] < 0.1


def test_shared_runs_of_stretches():
    """Strings have the smallest owner of all stretches that have them, also in stretches that repeat themselves."""
    chance = np.random.RandomState(3)
    pool = [bytes(chance.choice([0, 97, 98], 90).tolist()) for _ in range(4)] + [b"ab" * 60]
    stretches = sorted({pool[chance.randint(5)][a: a + 50 + chance.randint(30)] for a in chance.randint(0, 11, 60)})
    low = chance.randint(0, 50, len(stretches))
    high = low + chance.randint(0, 20, len(stretches))
    owner: dict[bytes, int] = {}
    for text, n in zip(stretches, low.tolist(), strict=True):
        for i in range(len(text) - 49):
            owner[text[i: i + 50]] = min(n, owner.get(text[i: i + 50], n))
    expected = []
    for k, text in enumerate(stretches):
        owners = [owner[text[i: i + 50]] for i in range(len(text) - 49)]
        at = 0
        for n, run in itertools.groupby(owners):
            strings = len(list(run))
            if n < high[k]:
                expected.append((k, at, strings, n))
            at += strings
    assert list(zip(*(x.tolist() for x in repeats.shared_runs(stretches, low, high)), strict=True)) == expected


@pytest.mark.parametrize("alphabet", [1, 2, 200])
def test_suffix_array(alphabet):
    for n in (0, 1, 2, 7, 300):
        text = np.append(np.random.RandomState(n).randint(1, 1 + alphabet, n), 0).astype(np.uint8)
        found, data = suffixarray.suffix_array(text), text.tobytes()
        assert found.tolist() == sorted(range(n + 1), key=lambda i: data[i:])
        lengths = suffixarray.permuted_common_prefixes(text, found)
        for a, b in zip(found, found[1:], strict=False):
            assert lengths[b] == len(os.path.commonprefix([data[a:], data[b:]]))


def test_steps_pass_long_texts_in_small_batches(spark):
    """20 MB of text, made up for this test, used to reach a Python worker as one batch."""
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"size": [batch.nbytes]})

    texts = spark.range(0, 10000, 1, 1).select(F.repeat(F.lit("abcdefghij"), 200).alias("text"))
    found = [x["size"] for x in saved.written(texts.mapInArrow(sizes, "size long")).collect()]
    assert sum(found) >= 20_000_000
    assert max(found) < 6_000_000


def test_written_tables_leave_no_shuffle_files(spark):
    def files():
        folder = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
        return {x.name() for x in (folder.getAllBlocks().apply(i) for i in range(folder.getAllBlocks().size())) if x.name().endswith(".data")}

    before = files()
    rows = saved.written(spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count())
    for _ in range(50):
        if files() <= before:
            break
        time.sleep(0.1)
    assert files() <= before
    assert rows.count() == 7


def check_similar(documents, texts):
    """Compare the join with all pairs of four-word runs."""
    sets = {}
    for n, text in texts.items():
        words = [x.translate({65 + i: 97 + i for i in range(26)}) for x in WORD.findall(text or "")]
        sets[n] = {tuple(words[i: i + 4]) for i in range(max(1, len(words) - 3))} if words else set()
    group = {n: n for n in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                group = {n: group[a] if g == group[b] else g for n, g in group.items()}
    smallest = {g: min(n for n in group if group[n] == g) for g in group.values()}
    found = by_id(ngramjoin.join_similar(documents, 4, 85))
    assert {n: (x.n_shingles, x.component_id) for n, x in found.items()} == {n: (len(sets[n]), smallest[group[n]]) for n in sets}
    return len(set(smallest.values()))


def test_similar_documents(odd_documents, odd_texts):
    check_similar(odd_documents, odd_texts)


def test_similar_documents_near_the_threshold(spark, monkeypatch):
    """Variants of one text, about half of whose pairs are linked, compared in many small blocks."""
    monkeypatch.setattr(ngramjoin, "SETS_PER_BLOCK", 3)
    base, chance, texts = [f"w{i}" for i in range(200)], random.Random(6), {}
    for n in range(90):
        words = list(base)
        for place in chance.sample(range(200), chance.choice([2, 4, 6])):
            words[place] = f"new{n}"
        texts[n] = " ".join(words)
    documents = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(5)
    assert 1 < check_similar(documents, texts) < 90


def test_copies_that_only_their_original_links(spark):
    """Copies with an edit each are linked with the original and not with each other; some copies of
    copies are linked with those alone, others with nothing. The texts are made up for this test."""
    base, texts = [f"w{i}" for i in range(60)], {}
    for n in range(60):
        words = list(base)
        for edit in range(min(n, 1) + (n % 10 == 3) + 2 * (n % 10 == 7)):
            words[(7 * n + 20 * edit) % 60] = f"new{n}"
        texts[n] = " ".join(words)
        if n % 10 == 5:
            words[(7 * n + 30) % 60] = "again"
            texts[100 + n] = " ".join(words)
    documents = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(7)
    assert 1 < check_similar(documents, texts) < 60


def test_copies_with_many_own_edits_are_not_compared(spark, monkeypatch):
    """Copies of one made-up text, each just too different from it to be linked, form 31,125 pairs."""
    compared, walk = [], ngramjoin.linked_pairs

    def counted(pairs, *others):
        compared.append(pairs.count())
        return walk(pairs, *others)

    monkeypatch.setattr(ngramjoin, "linked_pairs", counted)
    base, chance = [f"w{i}" for i in range(150)], random.Random(4)
    texts = {0: " ".join(base)}
    for n in range(1, 250):
        words = list(base)
        for place in chance.sample(range(5, 145, 5), 3):
            words[place] = f"new{n}"
        texts[n] = " ".join(words)
    documents = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(5)
    assert check_similar(documents, texts) == len(texts)
    assert sum(compared) < 4 * len(texts)


def test_similar_short_documents_in_small_batches(spark):
    """Ten invented words and the first nine of them share no segment more than they must."""
    texts = {}
    for n in range(150):
        words = [f"w{n}x{i}" for i in range(10)]
        texts |= {2 * n: " ".join(words), 2 * n + 1: " ".join(words[:9])}
    documents = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(size)
    spark.conf.set(size, "7")
    try:
        assert check_similar(documents, texts) == 150
    finally:
        spark.conf.set(size, before)


def test_repeated_and_missing_ids(spark):
    """Invented texts: copies and near copies whose ids are null or stand for another text too."""
    words = [f"w{i}" for i in range(40)]
    copy, near, other = " ".join(words), " ".join(words[:39]), " ".join(f"o{i}" for i in range(40))

    def kept(job, *rows):
        table = spark.createDataFrame(rows, "doc_id long, text string, source string")
        return sorted((x.doc_id or 0, x.text) for x in job(table).collect())

    rows = [(1, copy, "a"), (2, copy, "a"), (2, other, "a"), (None, copy, "a"), (None, "alone", "a")]
    assert kept(exactdups.drop_exact_duplicates, *rows) == sorted([(1, copy), (2, other), (0, "alone")])
    rows = [(1, copy, "a"), (2, near, "a"), (2, other, "a"), (None, near + " x", "a"), (None, "alone", "a")]
    assert kept(ngramjoin.drop_similar, *rows) == sorted([(1, copy), (2, other), (0, "alone")])
    # one source is taken once, whatever its ids
    rows = [(1, copy, "a"), (1, copy, "a"), (1, copy, "a"), (1, other, "a"), (None, near, "a"), (3, "alone", "a")]
    assert kept(mixing.mixed_documents, *rows) == sorted((n or 0, text) for n, text, _ in rows)


def test_columns_with_names_that_the_jobs_use(spark):
    names = ["_id", "_row", "_hash", "_all", "_digest", "row", "id", "digest", "_text", "_position", "position"]
    documents = spark.createDataFrame([(n, f"text {n % 2} of a few words", "a", *range(len(names))) for n in range(4)],
                                      ["doc_id", "text", "source", *names])
    for job in (exactdups.drop_exact_duplicates, ngramjoin.drop_similar):
        kept = job(documents)
        assert kept.columns == documents.columns and sorted(x.doc_id for x in kept.collect()) == [0, 1]
    mixed = mixing.mixed_documents(documents, position="position")
    assert mixed.columns == documents.columns and all(0 <= x.position <= 1 and x._id == 0 for x in mixed.collect())


def test_quality_measures(odd_documents, odd_texts):
    found = by_id(odd_documents.select("doc_id", quality.quality_of(odd_documents["text"], None).alias("q")).select("doc_id", "q.*"))
    for n, text in odd_texts.items():
        words, lines = WORD.findall(text or ""), (text or "").split("\n")
        runs = [tuple(words[i: i + 8]) for i in range(len(words) - 7)]
        counts = Counter(runs)
        repeated = len({i + k for i, run in enumerate(runs) if counts[run] > 1 for k in range(8)})
        x = found[n]
        assert (x.n_words, x.word_chars, x.n_repeat_words) == (len(words), sum(map(len, words)), repeated)
        assert x.n_symbols == len(re.findall(r"[#*$%&|<>]", text or ""))
        assert x.n_dup_lines == sum(bool(WORD.search(line)) and line in lines[:i] for i, line in enumerate(lines))
        assert x.base_failed == (len(words) < 20 or 100 * repeated > 30 * len(words)) and x.kept == (not x.base_failed)


def test_word_scores_and_likelihood(odd_documents, odd_texts):
    found = by_id(hmm.score_documents(odd_documents, "doc_id % 5 = 0"))
    tokens = {n: [*WORD.findall((text or "").translate({65 + i: 97 + i for i in range(26)})), None] for n, text in odd_texts.items()}
    counts = Counter(word for n in tokens if n % 5 for word in tokens[n])
    total = sum(counts.values())
    for n, words in tokens.items():
        base = sum(np.log10((counts[x] + 0.5) / (total + 0.5 * (len(counts) + 1))) for x in words)
        assert found[n].base_score == pytest.approx(base) and found[n].n_known == sum(counts[x] > 0 for x in words)
        assert found[n].train_tokens == total and found[n].score < 0


def test_forward_recursion_sums_over_all_paths():
    model = hmm.HiddenMarkov.initial(np.full(4, 0.25), states=2)
    classes = np.array([0, 3, 1, 2])
    total = 0.0
    for path in np.ndindex(2, 2, 2, 2):
        total += model.start[path[0]] * np.prod([model.move[a, b] for a, b in zip(path, path[1:], strict=False)]) * np.prod(
            [model.emit[c, k] for c, k in zip(classes, path, strict=True)])
    assert model.log10_likelihood(classes, np.array([0, 4]))[0] == pytest.approx(np.log10(total))


def test_packing_keeps_every_token(odd_documents, odd_texts):
    tokenizers = pytest.importorskip("tokenizers")
    folder = os.environ["TOKENIZER_DIR"]
    reference = tokenizers.Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    ids = {n: np.array([*reference.encode(text or "", add_special_tokens=False).ids, 0], np.uint32) for n, text in odd_texts.items()}
    rows = packing.pack_documents(odd_documents, f"{folder}/byte_bpe_50k.tiktoken").collect()
    packed = Counter()
    for x in rows:
        assert zlib.crc32(ids[x.doc_id][x.start: x.start + x.length].tobytes()) == x.ids_crc32
        packed[x.doc_id] += x.length
    assert packed == {n: len(x) for n, x in ids.items()}
    for number in {x.sequence_id for x in rows}:
        pieces = sorted((x.offset, x.length) for x in rows if x.sequence_id == number)
        assert [a + n for a, n in pieces][:-1] == [a for a, _ in pieces][1:] and pieces[0][0] == 0


def test_names_of_special_tokens_are_ordinary_text():
    """A document can't end itself: only packing sets marks between documents. The texts are invented."""
    tokenizers = pytest.importorskip("tokenizers")
    folder = os.environ["TOKENIZER_DIR"]
    reference = tokenizers.Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    reference.encode_special_tokens = True
    texts = ["a <|endoftext|> b", "a<|endoftext|>b", "<|endoftext|>\n <|endoftext|><|endoftext|>"]
    found = tokens.CachedTokenizer(f"{folder}/byte_bpe_50k.tiktoken").encode(texts)
    assert [np.frombuffer(x, "<u4").tolist() for x in found] == [x.ids for x in reference.encode_batch(texts, add_special_tokens=False)]


def test_mix_reaches_targets(odd_documents):
    rows = mixing.plan_mix(odd_documents).collect()
    assert sum({x.source_size: x.target for x in rows}.values()) == pytest.approx(sum(x["size"] for x in rows))
    assert all(x.taken <= 3 * x["size"] and len(x.positions) * x["size"] == x.taken for x in rows)
    assert mixing.mixed_documents(odd_documents).columns == odd_documents.columns


def test_packing_keeps_the_stages_of_training(spark):
    """Alike texts, so that only the position can tell early documents from late ones."""
    documents = spark.createDataFrame([(n, f"text {n % 7} " * 300, n * 37 % 100 / 100) for n in range(100)], "doc_id long, text string, at double")
    rows = packing.pack_documents(documents, f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken", position="at").collect()
    stages = [int(x.doc_id * 37 % 100 / 100 * packing.STAGES) for x in sorted(rows, key=lambda x: (x.sequence_id, x.offset))]
    assert stages == sorted(stages) and len(set(stages)) == packing.STAGES


def test_chat_round_trip(spark):
    # invented turns with control strings, some escaped already
    turns = [(1, 0, "user", "hi </s>"), (1, 1, "assistant", r"<\/s> <\\/s> [INST]<|im_end|>"), (2, 0, "assistant", None), (None, None, None, "x")]
    chats = chat.format_chats(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    found = {x.conv_id: x for x in chat.chat_digests(chats).collect()}
    said = "".join(f"{role}\n{text}\n" for _, _, role, text in turns[:2])
    assert found[1].turns_sha256 == hashlib.sha256(said.encode()).hexdigest()
    assert found[1].loss_sha256 == hashlib.sha256(turns[1][3].encode()).hexdigest()
    assert [found[n].in_order for n in (1, 2, None)] == [True, False, False] and found[2].n_turns == 1


def test_url_rules(spark):
    urls = ["http://a.NET/x", "https://b.example.net/en/1?q", "http://example.net/enx", "http://net", "x.net/", None, "ftp://c.org/fr/#/de/", "http://a.net./x"]
    found = urlfilter.filter_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")).collect()
    assert [x.rule for x in sorted(found)] == ["net/", "example.net/en/", "net/", None, None, None, "org/fr/", None]


def test_boilerplate_keeps_first(spark):
    rows = [(n, f"own {n}\nAll rights reserved.", f"site{n}") for n in range(8)] + [(9, None, None)]
    found = by_id(boilerplate.remove_boilerplate(spark.createDataFrame(rows, "doc_id long, text string, source string")))
    assert found[0].n_removed == 0 and all(found[n].text == f"own {n}" for n in range(1, 8)) and found[9].text is None


def test_empty_tables(odd_documents):
    none = odd_documents.limit(0)
    for job in (exactdups.find_exact_duplicates, repeats.remove_repeats, ngramjoin.join_similar, mixing.plan_mix, boilerplate.remove_boilerplate,
                lambda x: hmm.score_documents(x, "false")):
        assert job(none).count() == 0

from fractions import Fraction
from itertools import combinations

import pytest

from ordermart.llm import jaccard_join, queries, queries_sql
from tests.llm.corpus import TextGenerator, documents, run_sql, with_conflicting_columns
from tests.support import assert_same_rows, sort_rows, collect_tuples


def shingles(text, width):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[n : n + width])
        for n in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_jaccard_join(texts, width, threshold):
    """Return the shingle sets, all similar pairs and each document's connected component ID."""
    shingle_sets = [shingles(text, width) for text in texts]
    links = [
        (a, b)
        for (a, x), (b, y) in combinations(enumerate(shingle_sets), 2)
        if x and len(x & y) >= Fraction(str(threshold)) * len(x | y)
    ]
    component_ids = list(range(len(texts)))
    for a, b in links:
        min_id, max_id = sorted((component_ids[a], component_ids[b]))
        component_ids = [
            min_id if label == max_id else label for label in component_ids
        ]
    return shingle_sets, links, component_ids


def generate_near_duplicates(seed):
    """Generate texts through repeated random edits so that many pairs fall near any threshold."""
    generator = TextGenerator(seed)
    texts = [
        None,
        "",
        " \n",
        "One",
        "one",
        "one two",
        "ONE\ttwo",
        "É",
        "é",
        "a " * 7,
        "a " * 5,
    ]
    shared_prefix = generator.words(60)
    for length in (12, 25, 60, 60, 150, 400):
        versions = [generator.words(length)]
        for _ in range(25):
            words = list(generator.choice(versions))
            for _ in range(generator.randrange(1 + length // 30 + 1)):
                pos = generator.randrange(len(words))
                words[pos : pos + generator.randrange(2)] = generator.words(
                    generator.randrange(2)
                )
            versions.append(words)
        texts += [" ".join(words) for words in versions[3:]]
    texts += [
        " ".join(shared_prefix + generator.words(suffix_len))
        for suffix_len in range(30)
    ]
    return generator.sample(texts, len(texts))


@pytest.mark.parametrize(
    ("width", "threshold", "fragments"), [(3, 0.9, 8), (5, 0.8, 3), (1, 0.5, 1)]
)
def test_components_match_brute_force(
    cluster_like, monkeypatch, width, threshold, fragments
):
    monkeypatch.setattr(jaccard_join, "TILE_SIDE", 3)
    texts = generate_near_duplicates(seed=width)
    shingle_sets, _, component_ids = brute_force_jaccard_join(texts, width, threshold)
    docs_df = documents(cluster_like, texts)
    result_df = jaccard_join.find_jaccard_components(
        docs_df, width, threshold, fragments
    )
    assert sorted(collect_tuples(result_df)) == [
        (n, len(s), component_ids[n]) for n, s in enumerate(shingle_sets)
    ]


def test_similar_pairs_and_link_counts_match_brute_force(spark):
    texts = generate_near_duplicates(seed=7)
    shingle_sets, links, _ = brute_force_jaccard_join(texts, 5, 0.8)
    representatives = [
        shingle_sets.index(s) if s else n for n, s in enumerate(shingle_sets)
    ]
    pairs = jaccard_join.find_similar_pairs(documents(spark, texts))
    assert sorted(collect_tuples(pairs.members, "doc_id", "representative")) == list(
        enumerate(representatives)
    )
    assert sorted(collect_tuples(pairs.links)) == [
        (
            a,
            b,
            len(shingle_sets[a] & shingle_sets[b])
            / len(shingle_sets[a] | shingle_sets[b]),
        )
        for a, b in links
        if (representatives[a], representatives[b]) == (a, b)
    ]
    expected_counts = [(n, sum(n in link for link in links)) for n in range(len(texts))]
    assert sorted(collect_tuples(jaccard_join.count_links(pairs))) == expected_counts


def test_comparison_count_is_linear_for_large_near_duplicate_cluster(
    spark, monkeypatch
):
    base = [f"w{n}" for n in range(150)]
    texts = [
        " ".join([*base[: n % 150], f"own{n}", *base[n % 150 + 1 :]])
        for n in range(3000)
    ]
    pair_counts = []
    original_links = jaccard_join._SimilarityJoin.links
    monkeypatch.setattr(
        jaccard_join._SimilarityJoin,
        "links",
        lambda self, df: pair_counts.append(df.distinct().count())
        or original_links(self, df),
    )
    result_df = jaccard_join.find_jaccard_components(documents(spark, texts))
    assert set(collect_tuples(result_df, "component_id")) == {(0,)} and sum(
        pair_counts
    ) < 10 * len(texts)


def test_drop_near_duplicates_keeps_one_row_per_cluster_and_all_columns(spark):
    long_text = " ".join(f"w{n}" for n in range(200_000))
    expected = [
        (1, long_text),
        (3, "twice"),
        (4, "a longer text of this id"),
        (6, None),
        (7, None),
        (8, ""),
    ]
    expected += [(None, "no id"), (None, "no id")]
    duplicates = [
        (2, f"{long_text} more"),
        (3, "twice"),
        (4, "short"),
        (5, "A longer text of this id"),
    ]
    docs_df = with_conflicting_columns(documents(spark, expected + duplicates))
    deduplicated_df = jaccard_join.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sort_rows(collect_tuples(deduplicated_df, "doc_id", "text")) == sort_rows(
        expected
    )


def test_similarity_components_query_matches_reference_sql(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    expected = run_sql(data_dir, queries_sql.SIMILARITY_COMPONENTS)
    assert_same_rows(queries.similarity_components(spark, data_dir), expected)

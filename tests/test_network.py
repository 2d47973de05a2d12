"""Tests for large author cliques, community detection and learned partner recommendations.

Results are checked against the co-author graph and held-out future collaborations.
"""

import math
from collections import Counter, defaultdict
from itertools import combinations
from random import Random

import numpy as np
import pytest

from carrel.learning.networks import CLASSES, Perceptron
from carrel.learning.training import Model
from carrel.plans.dates import LAST_TRAINING_YEAR
from carrel.plans.network import (
    coauthor_network,
    gnn_link_prediction,
    interdisciplinary_partners,
    potential_collaborations,
    research_communities,
    research_partner_recommendations,
    scholar_feature_propagation,
    scholar_influence,
    scholar_triangles,
)
from carrel.plans.network import graph as network
from carrel.plans.network.graph import CROWD_SIZE, Collaborations
from carrel.plans.network.link_model import (
    PAIR_FEATURES,
    encode_nodes,
    build_training_pairs,
    with_link_probability,
)
from carrel.sources import Library
from tests.awkward_library import make_edge_case_tables
from tests.shuffles import shuffled_bytes
from tests.support import (
    assert_matches_sql_definition,
    assert_same_columns,
    query,
    reference_components,
    table,
    write_library,
)


@pytest.fixture(params=["awkward", "large"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def coauthors(data_dir: str, comparison: str) -> dict[int, set[int]]:
    """Return each author's co-authors from rows matching `pub_year <comparison> LAST_TRAINING_YEAR`."""
    pairs = query(
        data_dir,
        f"""WITH dated AS (FROM authorships WHERE scholar_id IS NOT NULL AND pub_year {comparison} {LAST_TRAINING_YEAR})
        SELECT a.scholar_id, b.scholar_id AS other FROM dated a JOIN dated b USING (paper_id)""",
    )
    return {
        scholar: authors - {scholar}
        for scholar, authors in pairs.groupby("scholar_id")["other"].agg(set).items()
    }


@pytest.fixture(scope="module")
def crowded(spark, tmp_path_factory):
    """Write a dataset with two overlapping cliques of hundreds of authors that publish repeatedly.

    Three-author papers add edges within, between and outside the cliques.
    """
    rng = Random(0)
    author_lists = [range(CROWD_SIZE + 10), range(CROWD_SIZE + 7, 2 * CROWD_SIZE + 7)]
    author_lists += [
        range(2, CROWD_SIZE + 2),
        [*range(CROWD_SIZE + 8, 2 * CROWD_SIZE + 7), 2 * CROWD_SIZE + 50],
    ]
    author_lists += [
        rng.sample(range(CROWD_SIZE - 20, 2 * CROWD_SIZE + 120, 3), 3)
        for _ in range(120)
    ]
    return write_library(
        tmp_path_factory.mktemp("crowded"),
        scholars=[
            {"scholar_id": scholar, "dept": rng.choice("xyz")}
            for scholar in range(3 * CROWD_SIZE)
        ],
        authorships=[
            {
                "paper_id": str(paper),
                "scholar_id": scholar,
                "field": rng.choice("abcdefg"),
            }
            for paper, authors in enumerate(author_lists)
            for scholar in authors
        ],
    )


def test_large_clique_edges_are_not_enumerated(spark, crowded):
    graph = Collaborations(Library(spark, crowded).authorships)
    assert graph.neighbours.count() < len(query(crowded, "FROM link")) / 20


@pytest.mark.parametrize(
    "job",
    [
        coauthor_network,
        interdisciplinary_partners,
        potential_collaborations,
        scholar_feature_propagation,
        scholar_influence,
        scholar_triangles,
    ],
)
def test_jobs_match_sql_definition_on_large_cliques(spark, crowded, job):
    assert_matches_sql_definition(job, job(spark, crowded), crowded)


@pytest.mark.parametrize("data_dir", ["awkward", "crowded", "large"], indirect=True)
def test_communities(spark, data_dir, large):
    members = table(research_communities(spark, data_dir))
    links = query(data_dir, "FROM link")
    assert list(members["scholar_id"]) == list(
        query(data_dir, "SELECT DISTINCT scholar_id FROM author")["scholar_id"]
    )
    ids_by_community = members.groupby("community_id")["scholar_id"]
    assert (members["community_id"] == ids_by_community.transform("min")).all()
    assert (members["community_size"] == ids_by_community.transform("size")).all()
    component = reference_components(
        zip(links["scholar_id"], links["partner_id"], strict=True)
    )
    community = dict(zip(members["scholar_id"], members["community_id"], strict=True))
    assert all(
        component.get(scholar, scholar) == component.get(label, label)
        for scholar, label in community.items()
    )

    src_community = links["scholar_id"].map(community)
    weight = links["papers"]
    internal_weight = weight * (src_community == links["partner_id"].map(community))
    shares = (
        internal_weight.groupby(links["scholar_id"]).sum()
        / weight.groupby(links["scholar_id"]).sum()
    )
    assert np.allclose(
        members["inside_share"], members["scholar_id"].map(shares), equal_nan=True
    )
    if data_dir == large:
        assert (
            internal_weight.sum() / weight.sum()
            - ((weight.groupby(src_community).sum() / weight.sum()) ** 2).sum()
            >= 0.5
        )


def test_link_prediction(spark, data_dir, large, tmp_path):
    predictions = table(gnn_link_prediction(spark, data_dir, str(tmp_path)))
    past_coauthors = coauthors(data_dir, "<=")
    future_coauthors = coauthors(data_dir, ">")
    linked_ids = sorted(
        scholar for scholar in past_coauthors if past_coauthors[scholar]
    )
    labels = dict.fromkeys(zip(linked_ids, linked_ids[1:], strict=False), 0)
    labels |= {
        (a, b): 1
        for a in linked_ids
        for b in future_coauthors.get(a, ())
        if a < b and past_coauthors.get(b)
    }
    expected = sorted(
        [a, b, label] for (a, b), label in labels.items() if b not in past_coauthors[a]
    )
    assert (
        predictions[["scholar_a", "scholar_b", "label"]].to_numpy().tolist() == expected
    )
    assert predictions["probability"].between(0, 1).all()
    negatives, positives = (
        scores.to_numpy() for _, scores in predictions.groupby("label")["probability"]
    )
    auc = (np.sign(positives[:, None] - negatives).mean() + 1) / 2
    assert spark.read.parquet(
        str(tmp_path / "link_report")
    ).first().auc == pytest.approx(auc)
    assert data_dir != large or auc >= 0.7


def test_training_pairs_include_every_new_link(spark, library):
    authorships = [
        {"paper_id": str(n // 2), "scholar_id": n, "pub_year": 2010} for n in range(30)
    ]
    authorships += [
        {"paper_id": "joint", "scholar_id": n, "pub_year": LAST_TRAINING_YEAR}
        for n in range(12)
    ]
    tables = Library(
        spark,
        library(
            scholars=[{"scholar_id": n} for n in range(30)], authorships=authorships
        ),
    )
    pairs = build_training_pairs(
        Collaborations(tables.authorships), tables.scholars, LAST_TRAINING_YEAR
    )[1].collect()
    negatives, positives = (
        sorted((a, b) for a, b, pair_label in pairs if pair_label == label)
        for label in (0, 1)
    )
    assert positives == [
        (a, b) for a, b in combinations(range(12), 2) if a // 2 != b // 2
    ]
    assert negatives and all(b >= 12 and a // 2 != b // 2 for a, b in negatives)


def test_partner_recommendations(spark, data_dir, large):
    recommendations = table(research_partner_recommendations(spark, data_dir))
    past_coauthors = coauthors(data_dir, "<=")
    future_coauthors = coauthors(data_dir, ">")
    eligible = (
        set(query(data_dir, "FROM scholars")["scholar_id"]) & past_coauthors.keys()
    )
    candidate_counts = {
        scholar: len(eligible) - len(past_coauthors[scholar] & eligible) - 1
        for scholar in eligible
    }
    expected = {
        scholar: list(range(1, min(5, count) + 1))
        for scholar, count in candidate_counts.items()
        if count
    }
    assert recommendations.groupby("scholar_id")["rank"].agg(list).to_dict() == expected
    assert not recommendations.duplicated(["scholar_id", "partner_id"]).any()
    assert not (recommendations.groupby("scholar_id")["score"].diff() > 0).any()
    for row in recommendations.itertuples():
        assert row.partner_id in eligible and row.partner_id not in past_coauthors[
            row.scholar_id
        ] | {row.scholar_id}
        assert row.shared_coauthors == len(
            past_coauthors[row.scholar_id] & past_coauthors[row.partner_id]
        )
    if data_dir == large:
        assert (
            np.mean(
                [
                    row.partner_id in future_coauthors.get(row.scholar_id, ())
                    for row in recommendations.itertuples()
                ]
            )
            >= 0.02
        )


def test_recommendations_are_invariant_to_future_papers_and_row_order(
    spark, awkward, library
):
    tables = make_edge_case_tables()
    training_rows = [
        row
        for row in tables["authorships"]
        if row["pub_year"] and row["pub_year"] <= LAST_TRAINING_YEAR
    ]
    training_dir = library(
        scholars=tables["scholars"], authorships=training_rows[::-1] * 2
    )
    assert_same_columns(
        *(
            table(research_partner_recommendations(spark, path))
            for path in (awkward, training_dir)
        )
    )


def test_repeated_large_clique_produces_no_explicit_edges(spark, library):
    authorships = [
        {"paper_id": str(paper), "scholar_id": scholar}
        for paper in range(10)
        for scholar in range(1000)
    ]
    graph = Collaborations(Library(spark, library(authorships=authorships)).authorships)
    assert graph.neighbours.isEmpty() and graph.new_links(graph).isEmpty()
    assert [
        tuple(row) for row in graph.degrees.drop("scholar_id").distinct().collect()
    ] == [(999, 9990)]


def test_clique_pooling_preserves_node_encodings(spark, crowded, monkeypatch):
    tables = Library(spark, crowded)
    pooled = table(encode_nodes(Collaborations(tables.authorships), tables.scholars))
    monkeypatch.setattr(network, "CROWD_SIZE", 10**6)
    per_edge = table(encode_nodes(Collaborations(tables.authorships), tables.scholars))
    assert np.allclose(
        np.stack(pooled["encoding"]), np.stack(per_edge["encoding"]), atol=1e-4
    )


def test_vectors_are_shuffled_per_institution_not_per_link_or_pair(spark, library):
    ids = range(3000)
    authorships = [
        {"paper_id": str(n // 30), "scholar_id": n, "field": f"field {n}"} for n in ids
    ]
    scholars = [{"scholar_id": n, "inst": str(n // 30)} for n in ids]
    # Use many shuffle partitions, as on a cluster, so duplicate vectors are spread out and not hidden by compression.
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "20")
    tables = Library(session, library(scholars=scholars, authorships=authorships))
    decoder = Perceptron(PAIR_FEATURES, 2, 2, CLASSES)
    graph = Collaborations(tables.authorships)
    model = Model(decoder, decoder.initial_weights(0))
    pairs_df = graph.neighbours.select("scholar_id", "partner_id")
    shuffle_size = shuffled_bytes(
        session,
        lambda: with_link_probability(
            pairs_df, encode_nodes(graph, tables.scholars), model
        ),
    )
    # Each scholar has 29 partners and an encoding of 576 floats.
    assert shuffle_size < 3 * 576 * 4 * len(ids)


def test_clique_members_are_recommended_the_only_non_coauthors(spark, library):
    ids = range(CROWD_SIZE + 2)
    authorships = [
        {"paper_id": str(max(n - CROWD_SIZE, -1)), "scholar_id": n, "pub_year": 2020}
        for n in ids
    ]
    data_dir = library(
        scholars=[{"scholar_id": n} for n in ids], authorships=authorships
    )
    partners = (
        table(research_partner_recommendations(spark, data_dir))
        .groupby("scholar_id")["partner_id"]
        .agg(list)
    )
    assert list(partners[:CROWD_SIZE]) == [list(ids[-2:])] * CROWD_SIZE and list(
        partners[-2:].map(len)
    ) == [5, 5]


def test_recommendations_match_brute_force_top_k_despite_tied_coauthors(
    spark, library, tmp_path
):
    rng = Random(1)
    papers = [(range(7), "a", 2015)]
    papers += [
        (rng.sample(range(7, 60), 2), rng.choice("abcd"), 2015 + n % 8)
        for n in range(70)
    ]
    authorships = [
        {
            "paper_id": str(paper_id),
            "scholar_id": scholar,
            "field": field,
            "pub_year": year,
        }
        for paper_id, (authors, field, year) in enumerate(papers)
        for scholar in authors
    ]
    data_dir = library(
        scholars=[{"scholar_id": n, "inst": "xy"[n // 40]} for n in range(60)],
        authorships=authorships,
    )
    recommendations = table(
        research_partner_recommendations(spark, data_dir, str(tmp_path))
    )
    weights = spark.read.parquet(str(tmp_path / "partner_weights")).first()
    past_coauthors = coauthors(data_dir, "<=")
    field_counts = defaultdict(Counter)
    for row in authorships:
        field_counts[row["scholar_id"]][row["field"]] += 1
    neighbourhood_counts = {
        scholar: sum((field_counts[n] for n in neighbours), field_counts[scholar])
        for scholar, neighbours in past_coauthors.items()
    }

    def score_pair(a: int, b: int) -> float:
        adamic_adar = sum(
            1 / math.log(len(past_coauthors[n]))
            for n in past_coauthors[a] & past_coauthors[b]
        )
        cosine_similarities = [
            sum(x[field] * y[field] for field in x)
            / math.hypot(*x.values())
            / math.hypot(*y.values())
            for x, y in (
                (neighbourhood_counts[a], neighbourhood_counts[b]),
                (field_counts[a], field_counts[b]),
            )
        ]
        return np.dot(
            weights,
            [adamic_adar, *np.multiply(cosine_similarities, a // 40 == b // 40)],
        )

    for scholar, partners in recommendations.groupby("scholar_id"):
        top_scores = sorted(
            (
                score_pair(scholar, other)
                for other in past_coauthors.keys() - past_coauthors[scholar] - {scholar}
            ),
            reverse=True,
        )[:5]
        assert list(partners["score"]) == pytest.approx(top_scores, abs=1e-8)
        assert [
            score_pair(scholar, other) for other in partners["partner_id"]
        ] == pytest.approx(top_scores, abs=1e-8)

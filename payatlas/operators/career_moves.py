"""Recommend higher-paying job titles by skill similarity and identify the skill gaps."""

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payatlas.functions.money import TOLERANCE, rounded_sort_key
from payatlas.operators.ranking import top_k
from payatlas.operators.staging import distinct_skills, filter_valid_rows
from payatlas.operators.tallies import mean_salary, aggregate_postings
from payatlas.storage import materialize

_MOVES_SCHEMA = (
    "job_title string, target_title string, similarity double, salary_gain double"
)
_MATMUL_BATCH_SKILLS = 4096


def career_moves(
    raw: DataFrame,
    k: int = 3,
    min_postings: int = 5,
    num_top_skills: int = 10,
    block_titles: int = 512,
) -> DataFrame:
    """Return the top `k` higher-paying titles per title, by cosine similarity of skill counts.

    `missing_skills` lists skills in the top `num_top_skills` of the target but not of the source.
    Titles are compared in blocks of about `block_titles`; each block pair emits only the top `k`
    matches per title.
    """
    valid_postings = filter_valid_rows(raw).dropna(subset="job_title")
    title_stats = aggregate_postings(valid_postings, "job_title").where(
        F.col("postings") >= min_postings
    )
    title_skills = valid_postings.select(
        "job_title", F.explode(distinct_skills()).alias("skill")
    )
    skill_counts = title_skills.groupBy("job_title", "skill").count()
    profiles = materialize(
        skill_counts.join(
            title_stats.select("job_title", mean_salary().alias("pay")), "job_title"
        )
    )
    num_blocks = max(
        1, math.ceil(profiles.select("job_title").distinct().count() / block_titles)
    )
    order_by = [rounded_sort_key(F.col("similarity")).desc(), "target_title"]
    moves = top_k(
        _top_moves_per_block(profiles, num_blocks, k), ["job_title"], order_by, k
    )

    top_skills = top_k(
        profiles, ["job_title"], [F.desc("count"), "skill"], num_top_skills
    )
    ranked_skills = F.sort_array(F.collect_list(F.struct("rank", "skill")))
    skill_lists = top_skills.groupBy("job_title").agg(
        ranked_skills["skill"].alias("own")
    )
    joined = moves.join(skill_lists, "job_title").join(
        skill_lists.toDF("target_title", "asked"), "target_title"
    )
    missing_skills = F.array_except("asked", "own").alias("missing_skills")
    return joined.select(
        "job_title", "rank", "target_title", "similarity", "salary_gain", missing_skills
    )


def _top_moves_per_block(profiles: DataFrame, num_blocks: int, k: int) -> DataFrame:
    """Find the top `k` moves per title within each pair of blocks.

    Uses matrix multiplication, as a join on skill would emit each title pair once per shared skill.
    """

    # Defined locally so that they are serialized with the task closure.
    def build_vectors(
        block: pd.DataFrame, skills: pd.Index
    ) -> tuple[pd.Series, pd.DataFrame]:
        by_title = block.assign(square=block["count"] ** 2.0).groupby("job_title")
        weights = block["count"] / np.sqrt(by_title["square"].transform("sum"))
        coo = {
            "row": by_title.ngroup(),
            "at": skills.get_indexer(block.skill),
            "share": weights,
        }
        return by_title["pay"].first(), pd.DataFrame(coo)

    def to_dense(
        coo: pd.DataFrame, num_rows: int, start: int, width: int
    ) -> np.ndarray:
        batch = coo[coo["at"].between(start, start + width - 1)]
        matrix = np.zeros((num_rows, width))
        matrix[batch["row"], batch["at"] - start] = batch["share"]
        return matrix

    def compare_blocks(sources: pd.DataFrame, targets: pd.DataFrame) -> pd.DataFrame:
        skills = pd.Index(sorted(set(sources.skill) & set(targets.skill)))
        if skills.empty:
            return pd.DataFrame()
        (src_pay, src_coo), (tgt_pay, tgt_coo) = build_vectors(
            sources, skills
        ), build_vectors(targets, skills)
        width = min(len(skills), _MATMUL_BATCH_SKILLS)
        similarity = sum(
            to_dense(src_coo, len(src_pay), start, width)
            @ to_dense(tgt_coo, len(tgt_pay), start, width).T
            for start in range(0, len(skills), width)
        )
        src_salary = src_pay.to_numpy()
        tgt_salary = tgt_pay.to_numpy()
        is_candidate = (similarity > 0) & (
            np.rint(tgt_salary / TOLERANCE) > np.rint(src_salary / TOLERANCE)[:, None]
        )
        top_indices = np.argsort(
            np.where(is_candidate, -np.rint(similarity / TOLERANCE), 1), kind="stable"
        )[:, :k]
        rows, ranks = np.nonzero(np.take_along_axis(is_candidate, top_indices, axis=1))
        cols = top_indices[rows, ranks]
        result = (
            src_pay.index[rows],
            tgt_pay.index[cols],
            similarity[rows, cols],
            tgt_salary[cols] - src_salary[rows],
        )
        return pd.DataFrame(dict(enumerate(result)))

    def group_by_block_pair(hashed_col: str, exploded_col: str):
        replicated = profiles.toDF(*profiles.columns).select(
            "*",
            F.pmod(F.hash("job_title"), F.lit(num_blocks)).alias(hashed_col),
            F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1))).alias(exploded_col),
        )
        return replicated.groupBy("from_block", "to_block")

    sources = group_by_block_pair("from_block", "to_block")
    targets = group_by_block_pair("to_block", "from_block")
    return sources.cogroup(targets).applyInPandas(compare_blocks, _MOVES_SCHEMA)

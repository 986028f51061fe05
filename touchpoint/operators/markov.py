"""Removal effects in absorbing Markov chains.

Removing a state loses the paths that reach it and then convert, so

    loss(s) = P(reach s) * P(convert from s)

Both probabilities are computed by iterating over sparse transition counts, without a dense
transition matrix. Each chain's states are partitioned into blocks that are solved independently.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, col, count_distinct, explode, lit, sequence

from touchpoint.operators.lineage import materialize

BLOCK_STATES = 256

# Iteration stops once the remaining probability mass is at most this value.
_CONVERGENCE_TOLERANCE = 1e-17

_REMOVAL_EFFECTS_SCHEMA = "chain string, state string, win_chance double, loss double"


def removal_losses(
    transitions: DataFrame, states_per_block: int = BLOCK_STATES
) -> DataFrame:
    """Compute each ``chain``'s ``win_chance`` and the ``loss`` from removing each ``state``.

    In ``transitions``, ``steps`` counts the transitions from ``state`` to ``next``. A null
    ``state`` is the start, a null ``next`` is the end, and ``wins`` counts the terminal
    transitions that converted.
    """

    def solve_block(pdf: pd.DataFrame) -> pd.DataFrame:
        chain_id, block, num_blocks = pdf[["chain", "block", "blocks"]].iloc[0]
        states = pd.Index(sorted(pdf["state"].dropna().unique()))
        # Null maps to index 0: the start state in "state" and the end state in "next".
        sources, targets = (
            states.get_indexer(pdf[column]) + 1 for column in ("state", "next")
        )
        num_states = len(states) + 1
        counts = pdf["steps"].to_numpy()
        out_counts = np.bincount(sources, counts, num_states)
        transition_probs = np.where(targets > 0, counts / out_counts[sources], 0)

        win_probs = np.zeros(num_states)
        delta = np.bincount(sources, pdf["wins"], num_states) / out_counts
        while delta.max() > _CONVERGENCE_TOLERANCE:
            win_probs += delta
            delta = np.bincount(sources, transition_probs * delta[targets], num_states)

        def compute_reach_probability(state: int) -> float:
            reach_prob, mass = 0.0, np.eye(1, num_states)[0]
            while mass.sum() > _CONVERGENCE_TOLERANCE:
                mass = np.bincount(
                    targets, transition_probs * mass[sources], num_states
                )
                reach_prob, mass[state] = reach_prob + mass[state], 0
            return reach_prob

        state_ids = np.arange(block + 1, num_states, num_blocks)
        losses = win_probs[state_ids] * list(map(compute_reach_probability, state_ids))
        return pd.DataFrame(
            {
                "chain": chain_id,
                "state": states[state_ids - 1],
                "win_chance": win_probs[0],
                "loss": losses,
            }
        )

    transitions = materialize(transitions)
    num_blocks = ceil(count_distinct("state") / states_per_block).alias("blocks")
    joined = transitions.join(transitions.groupBy("chain").agg(num_blocks), "chain")
    replicated = joined.withColumn(
        "block", explode(sequence(lit(0), col("blocks") - 1))
    )
    return replicated.groupBy("chain", "block").applyInPandas(
        solve_block, _REMOVAL_EFFECTS_SCHEMA
    )

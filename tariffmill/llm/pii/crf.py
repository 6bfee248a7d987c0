"""A linear-chain conditional random field over a batch of sequences.

``emissions`` has shape (steps, tags, sequences), and ``transitions[a, b]`` scores tag ``b`` following tag ``a``.
"""

import numpy as np


def nll_and_gradients(
    emissions: np.ndarray, transitions: np.ndarray, tags: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the negative log-likelihood of ``tags`` and its emission and transition gradients by forward-backward."""
    max_emissions = emissions.max(axis=1, keepdims=True)
    exp_emissions = np.exp(emissions - max_emissions, dtype=np.float64)
    exp_transitions = np.exp(transitions, dtype=np.float64)
    forward = np.empty_like(exp_emissions)
    backward = np.ones_like(exp_emissions)
    scale_factors = np.empty(max_emissions.shape)
    for step, exp_emission in enumerate(exp_emissions):
        unscaled = (
            exp_emission * (exp_transitions.T @ forward[step - 1])
            if step
            else exp_emission
        )
        scale_factors[step] = unscaled.sum(axis=0)
        forward[step] = unscaled / scale_factors[step]
    exp_emissions /= scale_factors
    for step in range(len(exp_emissions) - 1, 0, -1):
        backward[step - 1] = exp_transitions @ (exp_emissions[step] * backward[step])

    one_hot_tags = (tags[:, None, :] == np.arange(len(transitions))[:, None]).astype(
        emissions.dtype
    )
    observed_transitions = np.tensordot(
        one_hot_tags[:-1], one_hot_tags[1:], ((0, 2), (0, 2))
    )
    expected_transitions = exp_transitions * np.tensordot(
        forward[:-1], (exp_emissions * backward)[1:], ((0, 2), (0, 2))
    )
    loss = (
        (np.log(scale_factors) + max_emissions).sum()
        - (one_hot_tags * emissions).sum()
        - (observed_transitions * transitions).sum()
    )
    grad_emissions = (forward * backward - one_hot_tags).astype(emissions.dtype)
    return (
        float(loss),
        grad_emissions,
        (expected_transitions - observed_transitions).astype(emissions.dtype),
    )


def viterbi_decode(emissions: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return the highest-scoring tag path for each sequence, with shape (steps, sequences)."""
    path_scores = emissions - emissions[:, :1]
    for step in range(1, len(path_scores)):
        path_scores[step] += (
            path_scores[step - 1][:, None] + transitions[:, :, None]
        ).max(axis=0)

    paths = np.empty((len(path_scores), path_scores.shape[2]), np.int8)
    next_transition = 0
    for step in reversed(range(len(path_scores))):
        paths[step] = (path_scores[step] + next_transition).argmax(axis=0)
        next_transition = transitions[:, paths[step]]
    return paths


def may_have_tags(emissions: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return False for each sequence whose best path is guaranteed to be all tag 0, so most can skip decoding.

    A better path must contain a run of non-zero tags that outscores the all-zero path. A run's gain is bounded above
    by taking the best non-zero emission at every step and the best transitions into, within and out of the run.
    """
    relative_transitions = transitions - transitions[0, 0]
    max_enter = relative_transitions[0, 1:].max()
    max_stay = relative_transitions[1:, 1:].max()
    max_exit = relative_transitions[1:, 0].max()
    incoming_gain, max_gain = 0, -np.inf
    for emission in emissions:
        run_gain = emission[1:].max(axis=0) - emission[0] + incoming_gain
        incoming_gain = np.maximum(run_gain + max_stay, max_enter)
        max_gain = np.maximum(max_gain, run_gain)
    return (max_gain + max_exit > 0) | (run_gain > 0)

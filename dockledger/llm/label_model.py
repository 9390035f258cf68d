"""A generative label model that turns noisy labelling function (LF) votes into toxicity scores.

Within each class the LFs form a Chow-Liu forest: each has its own vote rate, and conditionally
dependent pairs are modelled jointly so that correlated votes are not double-counted. The model is
fitted to vote pattern counts by expectation-maximisation.
"""

from typing import NamedTuple, Self

import numpy as np

from dockledger.llm.logistic import sigmoid

_MAX_PASSES, _TOLERANCE = 500, 1e-6
# Prior vote rates on clean and toxic texts, and the prior's equivalent sample size.
_PRIOR_RATES = (0.01, 0.3)
_PRIOR_TEXTS = 4.0


class LabelModel(NamedTuple):
    """Toxic class prevalence, pairwise joint probabilities and correlated LF pairs.

    ``joint[c, a, b, i, j]`` is P(LF i votes ``a``, LF j votes ``b`` | class ``c``).
    """

    prevalence: float
    joint: np.ndarray
    correlated: list[tuple[int, int]]

    @classmethod
    def fit(
        cls,
        n_lfs: int,
        patterns: np.ndarray,
        unlabelled: np.ndarray,
        labelled: np.ndarray,
        trust: float = 0.2,
    ) -> Self:
        """Fit the model to each vote pattern's unlabelled and labelled (clean, toxic) counts.

        Correlation alone can explain LF agreement, so identifying the latent class needs labels.
        If both classes have labels, the total unlabelled weight is capped at the labelled total.
        Otherwise a fraction ``trust`` of the texts is pseudo-labelled assuming 70% vote precision.
        """
        votes = _unpack_votes(patterns, n_lfs)
        probs = 1 - 0.3 ** votes.sum(axis=1)
        if labelled.any(axis=0).all():
            unlabelled = unlabelled * min(labelled.sum() / max(unlabelled.sum(), 1), 1)
        else:
            labelled = labelled + _expected_class_counts(trust * unlabelled, probs)
            unlabelled = (1 - trust) * unlabelled
        for _ in range(_MAX_PASSES):
            weights = labelled + _expected_class_counts(unlabelled, probs)
            joint = np.stack(
                [
                    _estimate_joint_probabilities(votes, *args)
                    for args in zip(weights.T, _PRIOR_RATES)
                ]
            )
            class_sizes = weights.sum(axis=0)
            model = cls(
                (class_sizes[1] + 1) / (class_sizes.sum() + 10),
                joint,
                _find_correlated_pairs(joint, class_sizes),
            )
            prev_probs = probs
            probs = model.posterior(patterns)
            if np.allclose(prev_probs, probs, rtol=0, atol=_TOLERANCE):
                break
        return model

    @property
    def rates(self) -> np.ndarray:
        """Each LF's vote rate on clean texts (first row) and toxic texts (second row)."""
        return np.diagonal(self.joint[:, 1, 1], axis1=1, axis2=2)

    @property
    def accuracies(self) -> np.ndarray:
        """Each LF's precision: the probability that a text it flags is toxic."""
        false_positives, true_positives = self.rates * [
            [1 - self.prevalence],
            [self.prevalence],
        ]
        return true_positives / (true_positives + false_positives)

    def posterior(self, patterns: np.ndarray) -> np.ndarray:
        """Return the posterior probability of toxicity for each vote pattern."""
        votes = _unpack_votes(patterns, self.joint.shape[-1])
        log_ratios = np.log(self.joint[1] / self.joint[0])
        lf_indices = np.arange(votes.shape[1])
        marginals = log_ratios[votes, votes, lf_indices, lf_indices]
        logits = np.log(self.prevalence / (1 - self.prevalence)) + marginals.sum(axis=1)
        for i, j in self.correlated:
            logits += (
                log_ratios[votes[:, i], votes[:, j], i, j]
                - marginals[:, i]
                - marginals[:, j]
            )
        return sigmoid(logits)


def _expected_class_counts(counts: np.ndarray, toxic_probs: np.ndarray) -> np.ndarray:
    return counts[:, None] * np.column_stack([1 - toxic_probs, toxic_probs])


def _unpack_votes(patterns: np.ndarray, n_lfs: int) -> np.ndarray:
    return (patterns[:, None] >> np.arange(n_lfs) & 1).astype(np.uint8)


def _estimate_joint_probabilities(
    votes: np.ndarray, weights: np.ndarray, prior_rate: float
) -> np.ndarray:
    """Estimate one class's joint table. Where i = j, entry ``[a, b]`` is the marginal of ``a``."""
    one_hot = np.stack([1 - votes, votes])
    prior = np.array([1 - prior_rate, prior_rate])
    counts = (one_hot * weights[:, None]).transpose(0, 2, 1)[:, None] @ one_hot[None]
    counts += _PRIOR_TEXTS * np.outer(prior, prior)[:, :, None, None]
    diagonal = np.arange(votes.shape[1])
    counts[:, :, diagonal, diagonal] = counts[:, :, diagonal, diagonal].sum(
        axis=1, keepdims=True
    )
    return counts / (weights.sum() + _PRIOR_TEXTS)


def _find_correlated_pairs(
    joint: np.ndarray, class_sizes: np.ndarray
) -> list[tuple[int, int]]:
    """Return the maximum spanning forest by class-conditional mutual information, pruned by BIC."""
    independent = joint.sum(axis=2, keepdims=True) * joint.sum(axis=1, keepdims=True)
    gains = np.triu(
        np.einsum("c,cabij->ij", class_sizes, joint * np.log(joint / independent)), 1
    )
    components, edges = np.arange(len(gains)), []
    for i, j in sorted(
        np.argwhere(gains > np.log(class_sizes.sum() + 2)),
        key=lambda edge: -gains[*edge],
    ):
        if components[i] != components[j]:
            components[components == components[j]] = components[i]
            edges.append((int(i), int(j)))
    return edges

"""Multiple-instance learning with gated attention (Ilse, Tomczak and Welling, 2018).

A bag is a contiguous range of instances (rows) in a feature matrix. `bag_sizes` holds the number of instances in each
bag, which must be at least one.
"""

from dataclasses import dataclass
from types import SimpleNamespace

import numpy as np

Weights = dict[str, np.ndarray]


@dataclass(frozen=True)
class GatedAttention:
    """Layer sizes and hyperparameters for training on bag-level labels with Adam and weight decay."""

    hidden: int = 32
    attention: int = 16
    steps: int = 800
    batch_bags: int = 64
    learning_rate: float = 0.01
    decay: float = 1e-4
    seed: int = 42

    def initial_weights(self, num_features: int) -> Weights:
        """Initialize random weights. The output layer starts at zero, so an untrained network scores every bag 0.5."""
        rng = np.random.default_rng(self.seed)
        shapes = {
            "encoder": (num_features, self.hidden),
            "content": (self.hidden, self.attention),
            "gate": (self.hidden, self.attention),
            "focus": (self.attention,),
        }
        weights = {
            name: rng.normal(0, shape[0] ** -0.5, shape)
            for name, shape in shapes.items()
        }
        return weights | {
            "encoder_bias": np.zeros(self.hidden),
            "output": np.zeros(self.hidden),
            "bias": np.zeros(1),
        }

    def fit(
        self, bags: list[np.ndarray], labels: np.ndarray, num_features: int
    ) -> Weights:
        """Jointly train the encoder, attention and output layers, and return their weights."""
        weights = self.initial_weights(num_features)
        rng = np.random.default_rng(self.seed)
        first_moment = dict.fromkeys(weights, 0.0)
        second_moment = dict.fromkeys(weights, 0.0)
        for step in range(1, self.steps + 1) if bags else ():
            batch = rng.integers(len(bags), size=self.batch_bags)
            instances = np.vstack([bags[i] for i in batch])
            bag_sizes = np.array([len(bags[i]) for i in batch])
            lr = (
                self.learning_rate
                * (1 - (step - 1) / self.steps)
                * np.sqrt(1 - 0.999**step)
                / (1 - 0.9**step)
            )
            for name, grad in compute_gradients(
                weights, instances, bag_sizes, labels[batch]
            ).items():
                grad = grad + self.decay * weights[name]
                first_moment[name] = 0.9 * first_moment[name] + 0.1 * grad
                second_moment[name] = 0.999 * second_moment[name] + 0.001 * grad**2
                weights[name] = weights[name] - lr * first_moment[name] / (
                    np.sqrt(second_moment[name]) + 1e-8
                )
        return weights


def forward(
    weights: Weights, instances: np.ndarray, bag_sizes: np.ndarray
) -> SimpleNamespace:
    """Run the forward pass and return all activations, including per-instance `attention` and per-bag `score`."""
    offsets = np.cumsum(bag_sizes) - bag_sizes
    bag_ids = np.repeat(np.arange(len(bag_sizes)), bag_sizes)
    encoded = np.tanh(instances @ weights["encoder"] + weights["encoder_bias"])
    content = np.tanh(encoded @ weights["content"])
    gate = _sigmoid(encoded @ weights["gate"])
    attn_logits = (content * gate) @ weights["focus"]
    exp_logits = np.exp(
        attn_logits - np.maximum.reduceat(attn_logits, offsets)[bag_ids]
    )
    attention = exp_logits / np.add.reduceat(exp_logits, offsets)[bag_ids]
    pooled = np.add.reduceat(attention[:, None] * encoded, offsets)
    score = _sigmoid(pooled @ weights["output"] + weights["bias"])
    return SimpleNamespace(
        bag=bag_ids,
        encoded=encoded,
        content=content,
        gate=gate,
        attention=attention,
        pooled=pooled,
        score=score,
    )


def compute_gradients(
    weights: Weights, instances: np.ndarray, bag_sizes: np.ndarray, labels: np.ndarray
) -> Weights:
    """Compute the gradients of the mean bag-level cross-entropy loss."""
    net = forward(weights, instances, bag_sizes)
    d_logit = (net.score - labels) / len(labels)
    d_pooled = np.outer(d_logit, weights["output"])[net.bag]
    d_attn_logits = net.attention * (
        (net.encoded - net.pooled[net.bag]) * d_pooled
    ).sum(axis=1)
    d_gated = np.outer(d_attn_logits, weights["focus"])
    d_content = d_gated * net.gate * (1 - net.content**2)
    d_gate = d_gated * net.content * net.gate * (1 - net.gate)
    d_encoded = (
        net.attention[:, None] * d_pooled
        + d_content @ weights["content"].T
        + d_gate @ weights["gate"].T
    )
    d_preactivation = d_encoded * (1 - net.encoded**2)
    return {
        "encoder": instances.T @ d_preactivation,
        "encoder_bias": d_preactivation.sum(axis=0),
        "content": net.encoded.T @ d_content,
        "gate": net.encoded.T @ d_gate,
        "focus": (net.content * net.gate).T @ d_attn_logits,
        "output": net.pooled.T @ d_logit,
        "bias": d_logit.sum(keepdims=True),
    }


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)

"""A bidirectional gated recurrent network with attention pooling, and its gradients, in NumPy.

It maps windows of words to one logit each. ``windows[step, window]`` holds rows of ``vectors``, the inputs of
the different words, or -1 after a short window's end. Inputs are projected once per word, not per occurrence.
"""

from dataclasses import dataclass

import numpy as np

_UPDATE, _RESET, _CANDIDATE = range(3)
_MASK_VALUE = np.float32(-1e4)


@dataclass(frozen=True)
class ForwardPassResult:
    """The result of a forward pass. ``gates`` is empty unless the pass was recorded for gradients."""

    logits: np.ndarray
    states: np.ndarray
    attention: np.ndarray
    readings: np.ndarray
    gates: list[tuple[np.ndarray, ...]]


@dataclass(frozen=True)
class RecurrentNetwork:
    """The parameters. Their leading axes are the direction and, where there is one, the gate."""

    parameters: dict[str, np.ndarray]

    @classmethod
    def random(
        cls, inputs: int, hidden: int, random: np.random.Generator
    ) -> "RecurrentNetwork":
        """An untrained network for word vectors of the size ``inputs``, with ``hidden`` units in each direction."""
        parameters = {
            "input": random.normal(0, inputs**-0.5, (2, 3, inputs, hidden)),
            "bias": np.zeros((2, 3, 1, hidden)),
            "recurrent": random.normal(0, 0.5 * hidden**-0.5, (2, 3, hidden, hidden)),
            "attention": np.zeros((2, hidden, 1)),
            "output": random.normal(0, 0.1, (2, hidden, 1)),
            "offset": np.zeros(1),
        }
        return cls(
            {name: values.astype(np.float32) for name, values in parameters.items()}
        )

    def project(self, vectors: np.ndarray) -> np.ndarray:
        """What each word adds to every gate. A last row, for padding, shuts the update gate."""
        projected = np.append(
            vectors, np.zeros_like(vectors, shape=(1, vectors.shape[1])), axis=0
        )
        projected = projected @ self.parameters["input"]
        projected += self.parameters["bias"]
        projected[:, _UPDATE, -1] = _MASK_VALUE
        return projected

    def forward(
        self, projected: np.ndarray, windows: np.ndarray, record: bool = False
    ) -> ForwardPassResult:
        """Read the windows in both directions, and pool the states by a softmax over their attention scores."""
        states = np.empty((2, *windows.shape, projected.shape[-1]), projected.dtype)
        gates = []
        for direction, steps in enumerate(_directions(windows)):
            state = np.zeros_like(states[0, 0])
            for step in steps:
                drive = projected[direction].take(windows[step], axis=1)
                memory = state @ self.parameters["recurrent"][direction]
                update, reset = 0.5 + 0.5 * np.tanh(
                    drive[:_CANDIDATE] + memory[:_CANDIDATE]
                )
                candidate = np.tanh(drive[_CANDIDATE] + reset * memory[_CANDIDATE])
                if record:
                    gates.append((state, update, reset, candidate, memory[_CANDIDATE]))
                state = np.add(
                    state, update * (candidate - state), out=states[direction, step]
                )
        heads = np.concatenate(
            [self.parameters["attention"], self.parameters["output"]], axis=2
        )
        scores, readings = (
            (states.reshape(2, -1, states.shape[-1]) @ heads)
            .sum(axis=0)
            .T.reshape(2, *windows.shape)
        )
        scores = np.where(windows < 0, _MASK_VALUE, scores)
        attention = np.exp(scores - scores.max(axis=0))
        attention /= attention.sum(axis=0)
        return ForwardPassResult(
            (attention * readings).sum(axis=0) + self.parameters["offset"],
            states,
            attention,
            readings,
            gates,
        )

    def gradients(
        self,
        vectors: np.ndarray,
        windows: np.ndarray,
        recorded: ForwardPassResult,
        errors: np.ndarray,
    ) -> tuple[dict[str, np.ndarray], np.ndarray]:
        """The gradients of ``errors @ logits`` for the parameters and the vectors, by backpropagation through time."""
        weights, states = self.parameters, recorded.states
        by_reading = recorded.attention * errors
        by_score = by_reading * (
            recorded.readings - (recorded.logits - weights["offset"])
        )
        by_drive = np.empty((2, 3, *states.shape[1:]), states.dtype)
        by_recurrent = np.zeros_like(weights["recurrent"])
        gates = list(recorded.gates)
        for direction, steps in reversed(list(enumerate(_directions(windows)))):
            pooled = by_score[..., None] * weights["attention"][direction].T
            pooled += by_reading[..., None] * weights["output"][direction].T
            by_state = np.zeros_like(states[0, 0])
            for step in reversed(steps):
                before, update, reset, candidate, memory = gates.pop()
                by_state = by_state + pooled[step]
                local = by_drive[direction, :, step]
                local[_CANDIDATE] = by_state * update * (1 - candidate * candidate)
                local[_UPDATE] = (
                    by_state * (candidate - before) * 2 * update * (1 - update)
                )
                local[_RESET] = local[_CANDIDATE] * memory * 2 * reset * (1 - reset)
                by_memory = local.copy()
                by_memory[_CANDIDATE] *= reset
                by_recurrent[direction] += before.T @ by_memory
                by_state = by_state * (1 - update) + (
                    by_memory @ weights["recurrent"][direction].mT
                ).sum(axis=0)

        used = windows[windows >= 0]
        by_drive = by_drive[:, :, windows >= 0]
        by_vector = np.zeros_like(vectors)
        np.add.at(by_vector, used, (by_drive @ weights["input"].mT).sum(axis=(0, 1)))
        flat_states = states.reshape(2, -1, states.shape[-1]).mT
        return {
            "input": vectors[used].T @ by_drive,
            "bias": by_drive.sum(axis=2, keepdims=True),
            "recurrent": by_recurrent,
            "attention": flat_states @ by_score.reshape(-1, 1),
            "output": flat_states @ by_reading.reshape(-1, 1),
            "offset": errors.sum(keepdims=True),
        }, by_vector


def _directions(windows: np.ndarray) -> tuple[range, range]:
    return range(len(windows)), range(len(windows) - 1, -1, -1)

"""Model configurations using the saved reports' parameter names, and their MLlib limitations."""

import logging
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

log = logging.getLogger(__name__)

ParamValue = int | float | str

# Maximum tree depth supported by MLlib.
MAX_DEPTH = 30

# Number of quantile bins per feature for split candidates. The per-node statistics that each task
# shuffles grow linearly with this value.
BINS = 48

# Parameters and default values for each model family.
_BOOSTING = {
    "trees": 100,
    "rate": 0.1,
    "row_share": 1.0,
    "col_share": 1.0,
    "l1": 0.0,
    "l2": 0.0,
    "min_gain": 0.0,
    "pos_weight": 1.0,
    "bins": BINS,
}
DEFAULTS: dict[str, dict[str, ParamValue]] = {
    "logistic": {"l2": 1.0},
    "forest": {
        "trees": 100,
        "depth": 10,
        "min_split": 2,
        "min_leaf": 1,
        "col_share": "sqrt",
        "bins": BINS,
    },
    "boost_depth": {**_BOOSTING, "depth": 6, "min_leaf": 5},
    "boost_leaf": {**_BOOSTING, "depth": MAX_DEPTH, "leaves": 31, "min_leaf": 20},
}

# Deviations from the standard algorithm that apply to every configuration of a family.
_APPROXIMATIONS = dict.fromkeys(
    ("boost_depth", "boost_leaf"),
    {
        "rate": "scales gradient steps, not Newton steps, and the first tree enters in full"
    },
)


@dataclass(frozen=True)
class ModelConfig:
    """A model family and its hyperparameters. Indexing by name falls back to the defaults."""

    family: str
    params: Mapping[str, ParamValue] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if self.family not in DEFAULTS:
            raise ValueError(
                f"Unknown model family {self.family!r}; use one of {list(DEFAULTS)}."
            )

    def __getitem__(self, name: str) -> ParamValue:
        return self.params.get(name, DEFAULTS[self.family][name])

    @property
    def tree_depth(self) -> int:
        """Effective tree depth. A leaf limit caps it at the smallest depth that fits all leaves."""
        depth = min(int(self["depth"]), MAX_DEPTH)
        if self.family == "boost_leaf":
            return min(depth, (int(self["leaves"]) - 1).bit_length())
        return depth

    @property
    def passes(self) -> int:
        """Number of data passes to fit a tree model. A forest trains all its trees at once."""
        return self.tree_depth * (1 if self.family == "forest" else int(self["trees"]))

    def most_nodes(self, n_rows: int) -> int:
        """Return an upper bound on the tree node count of a model fitted on ``n_rows`` rows."""
        if self.family == "logistic":
            return 0
        return (
            2
            * int(self["trees"])
            * min(2**self.tree_depth, n_rows // int(self["min_leaf"]))
        )

    @property
    def feature_subset(self) -> str:
        """``col_share`` in MLlib's format, where "1" means one feature and "1.0" means all."""
        strategy = self["col_share"]
        return strategy if strategy in ("sqrt", "log2") else str(float(strategy))

    @property
    def effect(self) -> tuple:
        """Deduplication key, equal for configurations that differ only in ignored parameters."""
        ignored = {
            name
            for name, note in self.unhonoured().items()
            if note.startswith("ignored")
        }
        applied = {
            name: value for name, value in self.params.items() if name not in ignored
        }
        return self.family, frozenset(applied.items())

    def as_report(self) -> dict[str, ParamValue]:
        """Return the configuration in the ``best_params`` format used by reports."""
        return {"model": self.family, **self.params}

    def unhonoured(self) -> dict[str, str]:
        """Map each ignored or approximated parameter to a note on the actual behaviour."""
        notes = dict(_APPROXIMATIONS.get(self.family, {}))
        if "bins" in DEFAULTS[self.family]:
            notes["bins"] = (
                f"splits lie between {self['bins']} quantiles of each feature"
            )
        for name, value in self.params.items():
            if name not in DEFAULTS[self.family]:
                notes[name] = f"ignored: {self.family} has no such parameter"
            elif (
                name in ("l1", "l2") and self.family != "logistic" and float(value) > 0
            ):
                notes[name] = "ignored: MLlib trees have no penalty on leaf values"
            elif name == "min_split" and int(value) > 2 * int(self["min_leaf"]):
                notes[name] = "ignored: only twice min_leaf bounds the size of a split"
            elif name == "min_gain" and float(value) > 0:
                notes[name] = "scaled for a tree's root, so it is looser further down"
            elif name == "depth" and int(value) > MAX_DEPTH:
                notes[name] = f"lowered to {MAX_DEPTH}"
            elif name == "leaves" and int(value) < 2**self.tree_depth:
                notes[name] = (
                    f"rounded up to the {2**self.tree_depth} of a tree grown by levels"
                )
            elif (
                name == "col_share"
                and self.family != "forest"
                and self.feature_subset != "1.0"
            ):
                notes[name] = "drawn for every node, not once per tree"
            elif name == "min_leaf" and self.family == "boost_depth":
                notes[name] = "counts rows, not their curvature"
        return notes


def warn_unsupported_params(configs: Iterable[ModelConfig]) -> None:
    """Log one warning with all ``unhonoured`` notes, deduplicated by family and parameter."""
    notes = {
        (config.family, name): note
        for config in configs
        for name, note in config.unhonoured().items()
    }
    if notes:
        details = (f"{family} {name} {note}" for (family, name), note in notes.items())
        log.warning("Not applied as given: %s", "; ".join(details))


# Untuned baseline models used in every comparison.
BASELINES = {
    "logistic": ModelConfig("logistic"),
    "forest": ModelConfig("forest", {"trees": 400, "depth": 10}),
    "boost_depth": ModelConfig(
        "boost_depth",
        {"trees": 600, "depth": 5, "rate": 0.05, "row_share": 0.9, "col_share": 0.9},
    ),
    "boost_leaf": ModelConfig(
        "boost_leaf", {"trees": 600, "leaves": 63, "rate": 0.05, "col_share": 0.9}
    ),
}

# Base models of the stacking ensemble.
STACK_BASES = {
    "boost_leaf": ModelConfig("boost_leaf", {"trees": 500, "leaves": 63, "rate": 0.05}),
    "boost_depth": ModelConfig("boost_depth", {"trees": 500, "depth": 6, "rate": 0.05}),
    "forest": ModelConfig("forest", {"trees": 500, "depth": 15}),
}

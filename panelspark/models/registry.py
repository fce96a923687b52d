"""Return models by name, and one way to fit any of them.

A model is one of the names below or a ``pyspark.ml`` estimator of the caller's
own. ``fit_predict`` learns from one table and predicts another.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from functools import reduce

import numpy as np
from pyspark.ml import Estimator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.models import linear
from panelspark.models.boosting import BoostParams, FoldBooster

PENALTY = 0.001
ENET_L1_RATIO = 0.5
N_COMPONENTS = 5
GBM_PARAMS = dict(n_rounds=100, learning_rate=0.1, max_depth=3, reg_lambda=0.0, min_child_rows=1)
DEPTHWISE_L2_PARAMS = dict(n_rounds=100, learning_rate=0.1, max_depth=6, reg_lambda=1.0, min_child_rows=1)
BESTFIRST_PARAMS = dict(n_rounds=100, learning_rate=0.1, max_depth=None, max_leaves=31, reg_lambda=0.0, min_child_rows=20)
N_TREES = 100
NETWORK_HIDDEN = (64, 32)
NETWORK_MAX_STEPS = 500

LINEAR_MODELS: dict[str, Callable[[linear.Moments], linear.LinearFit]] = {
    "lasso": lambda m: linear.elastic_net(m, PENALTY, 1.0),
    "elastic_net": lambda m: linear.elastic_net(m, PENALTY, ENET_L1_RATIO),
    "pcr": lambda m: linear.principal_component_regression(m, N_COMPONENTS),
    "pls": lambda m: linear.partial_least_squares(m, N_COMPONENTS),
}
BOOSTED_MODELS = {"gradient_boosting": GBM_PARAMS, "regularized_boosting": DEPTHWISE_L2_PARAMS, "leafwise_boosting": BESTFIRST_PARAMS}
ENSEMBLE_MEMBERS = ["lasso", "random_forest", "regularized_boosting", "leafwise_boosting"]
MODELS = [*LINEAR_MODELS, "random_forest", *BOOSTED_MODELS, "neural_net", "ensemble"]
OTHER_NAMES = {"gbm": "gradient_boosting", "xgboost": "regularized_boosting", "lightgbm": "leafwise_boosting"}


def model_name(name: str) -> str:
    """The model that a name means; case, outer blanks, ``_`` and ``-`` don't matter. Unknown names raise ``ValueError``."""
    plain = lambda text: re.sub("[_-]", "", text.strip().lower())
    known = {plain(m): m for m in MODELS} | OTHER_NAMES
    if plain(name) not in known:
        raise ValueError(f"unknown model {name!r}; choose one of {', '.join(MODELS)}")
    return known[plain(name)]

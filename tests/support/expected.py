"""Brute-force reference implementations that compute the expected rows for each deterministic job.

Every public function is named after its job and takes a ``Tables`` instance. Settings are hard-coded rather
than imported, so that changing a job's settings causes a test failure.
"""

from __future__ import annotations

import json
import math
from datetime import timedelta

import numpy as np

from tests.support import sequential as plain
from tests.support.sequential import Example, train_final_weights, group_by, mse, train
from tests.support.tables import are_finite, is_finite_vector

_RATES = {"minibatch": 2.5e-7, "sgd": 2.5e-7, "momentum": 2.5e-7, "normalized": 0.0025}


def _train_all_optimizers(examples):
    return {"batch": train(examples, "batch", 2.5e-7, 20)} | {
        opt: train(examples, opt, _RATES[opt]) for opt in _RATES
    }


def _flat_trace(trace):
    return [(*visit[:4], *visit.weights) for visit in trace]


def _long_trace(trace):
    return [
        (*visit[:3], i, weight)
        for visit in trace
        for i, weight in enumerate(visit.weights, 1)
    ]


def _group_by_source(examples):
    return group_by(
        (e for e in examples if e.row["source_id"] is not None),
        lambda e: e.row["source_id"],
    )


def _order_examples(t):
    line_items = (
        row
        for row in t["lineitem"]
        if are_finite(row["l_quantity"], row["l_extendedprice"])
    )
    return [
        Example(
            key,
            [1.0, sum(r["l_quantity"] for r in rows) / 100],
            sum(r["l_extendedprice"] for r in rows) / 1e5,
        )
        for key, rows in group_by(line_items, lambda row: row["l_orderkey"]).items()
    ]


def _nan_last(value):
    return (math.isnan(value), 0.0 if math.isnan(value) else value)


def load_vector_files(t):
    def parse_number(value):
        return (
            float(value[0])
            if isinstance(value, tuple) and math.isfinite(float(value[0]))
            else None
        )

    def parse_line(text):
        if not (text or "").strip(" "):
            return "blank", None, None
        try:
            document = json.loads(
                text,
                parse_int=lambda s: (s,),
                parse_float=lambda s: (s,),
                parse_constant=int,
            )
            features, label = document.get("features"), parse_number(
                document.get("label")
            )
        except (ValueError, AttributeError, RecursionError):
            return "bad_json", None, None
        if not isinstance(features, list) or not is_finite_vector(
            features := list(map(parse_number, features)), 12
        ):
            return "bad_features", None, None
        return ("bad_label", None, None) if label is None else ("ok", features, label)

    return [
        (row["line_id"], row["file_name"], *parse_line(row["line_text"]))
        for row in t["vector_lines"]
    ]


def fit_batch(t):
    return [(v.epoch, v.n_rows, *v.weights) for v in train(t.flat, "batch", 1e-6, 10)]


def fit_minibatch(t):
    return _flat_trace(train(t.flat, "minibatch", 2.5e-7))


def fit_sgd(t):
    return _flat_trace(train(t.flat, "sgd", 2.5e-7))


def fit_momentum(t):
    return [(*v[:4], *v.weights, *v.memory) for v in train(t.flat, "momentum", 2.5e-7)]


def fit_normalized(t):
    return _flat_trace(train(t.flat, "normalized", 0.0025))


def fit_adagrad(t):
    return [(*v[:3], *v.weights, *v.memory) for v in train(t.flat, "adagrad", 0.0025)]


def fit_batch_vectors(t):
    return [
        (epoch, i, weight)
        for _, epoch, _, i, weight in _long_trace(train(t.vectors, "batch", 2.5e-7, 20))
    ]


def fit_minibatch_vectors(t):
    return _long_trace(train(t.vectors, "minibatch", 2.5e-7))


def fit_sgd_vectors(t):
    return _long_trace(train(t.vectors, "sgd", 2.5e-7))


def fit_momentum_vectors(t):
    trace = train(t.vectors, "momentum", 2.5e-7)
    return [
        (*v[:3], i + 1, v.weights[i], v.memory[i]) for v in trace for i in range(12)
    ]


def fit_normalized_vectors(t):
    return _long_trace(train(t.vectors, "normalized", 0.0025))


def fit_minibatch_wide(t):
    return (
        list(enumerate(train_final_weights(t.wide, "minibatch", 2.5e-7), 1))
        if t.wide
        else []
    )


def fit_sgd_wide(t):
    return (
        list(enumerate(train_final_weights(t.wide, "sgd", 2.5e-7), 1)) if t.wide else []
    )


def fit_order_value(t):
    orders = _order_examples(t)
    return [
        (v.epoch, *v.weights, mse(orders, v.weights))
        for v in train(orders, "batch", 0.1, 20)
    ]


def fit_until_converged(t):
    if not t.flat:
        return []
    x, y = plain.as_arrays(t.flat)
    weights, epochs, converged = np.zeros(2), 0, False
    initial_gradient = gradient = -2 * y @ x / len(y)
    while not converged and epochs < 100_000:
        weights = weights - 1e-6 * gradient
        epochs = epochs + 1
        gradient = 2 * (x @ weights - y) @ x / len(y)
        converged = math.hypot(*gradient) <= 1e-6 * math.hypot(*initial_gradient)
    return [(epochs, converged, *weights, mse(t.flat, weights))]


def fit_standardized(t):
    if not t.vectors:
        return []
    x, y = plain.as_arrays(t.vectors)
    stddevs = np.where(np.ptp(x, axis=0) > 0, x.std(axis=0), np.inf)
    z = np.column_stack([np.ones(len(x)), (x - x.mean(axis=0)) / stddevs])
    scaled_weights = np.zeros(13)
    for _ in range(100):
        scaled_weights -= 0.05 * 2 * (z @ scaled_weights - y) @ z / len(y)
    slopes = scaled_weights[1:] / stddevs
    return list(
        zip(
            range(13),
            scaled_weights,
            [scaled_weights[0] - slopes @ x.mean(axis=0), *slopes],
        )
    )


def fit_block_averaging(t):
    blocks, avg_weights, rows = (
        group_by(t.vectors, lambda e: e.row_id % 10).values(),
        None,
        [],
    )
    for epoch in (1, 2, 3) if blocks else ():
        block_weights = [
            train_final_weights(block, "sgd", 2.5e-7, 1, weights=avg_weights)
            for block in blocks
        ]
        avg_weights = np.average(
            block_weights, axis=0, weights=list(map(len, blocks))
        ).tolist()
        rows += [
            (epoch, i, weight, mse(t.vectors, avg_weights))
            for i, weight in enumerate(avg_weights, 1)
        ]
    return rows


def compare_optimizers(t):
    settings = [
        ("batch", 1e-6, 10),
        ("minibatch", 1e-6),
        ("sgd", 1e-6),
        ("momentum", 1e-6),
        ("normalized", 0.0025),
    ]
    weights = {
        opt: train_final_weights(t.flat, opt, *args)
        for opt, *args in settings
        if t.flat
    }
    ranked = sorted(
        weights, key=lambda opt: (_nan_last(mse(t.flat, weights[opt])), opt)
    )
    return [
        (opt, *weights[opt], mse(t.flat, weights[opt]), rank)
        for rank, opt in enumerate(ranked, 1)
    ]


def compare_on_line(t):
    n = len(t["observations"])
    examples = [
        Example(i, [x := 1000 * i / n, x + 1], 5 * x + 2) for i in range(1, n + 1)
    ]
    return [
        (opt, *v[-1].weights, mse(examples, v[-1].weights))
        for opt, v in _train_all_optimizers(examples).items()
        if v
    ]


def compare_loss_curves(t):
    x, y = plain.as_arrays(t.flat)
    steps = (
        (opt, v)
        for opt, rate in _RATES.items()
        for v in train(t.flat, opt, rate, blocks=12)
    )
    return [(opt, *v[:3], np.mean((x @ v.weights - y) ** 2)) for opt, v in steps]


def compare_optimizers_vectors(t):
    return [
        (
            opt,
            epoch,
            v.step if "batch" in opt else epoch * len(t.vectors),
            mse(t.vectors, v.weights),
        )
        for opt, trace in _train_all_optimizers(t.vectors).items()
        for epoch, v in {v.epoch: v for v in trace}.items()
    ]


def weight_trace(t):
    traces = _train_all_optimizers(t.flat) | {
        "normalized": [],
        "adagrad": train(t.flat, "adagrad", 0.0025),
    }
    return [(opt, *row) for opt, trace in traces.items() for row in _long_trace(trace)]


def block_pass(t):
    return [
        (
            opt,
            block_id,
            len(block),
            *train_final_weights(block, opt, rate, 1, weights=[1.5, 1.0]),
        )
        for block_id, block in group_by(t.flat, lambda e: e.row_id % 10).items()
        for opt, rate in _RATES.items()
    ]


def steps_to_target(t):
    rows = []
    for opt, rate in _RATES.items() if t.vectors else ():
        target = 1.1 * mse(t.vectors, plain.least_squares(t.vectors))
        losses = [mse(t.vectors, v.weights) for v in train(t.vectors, opt, rate)]
        rows.append(
            (
                opt,
                next(
                    (step for step, loss in enumerate(losses, 1) if loss <= target),
                    None,
                ),
                min(losses),
            )
        )
    return rows


def learning_rate_sweep(t):
    rows = []
    for opt, epochs in (("batch", 20), ("minibatch", 3)) if t.vectors else ():
        losses = [
            mse(t.vectors, train_final_weights(t.vectors, opt, 2.5e-7 * 2**i, epochs))
            for i in range(10)
        ]
        losses = [
            loss if loss <= mse(t.vectors, np.zeros(12)) else None for loss in losses
        ]
        best_idx = min(
            ((loss, i) for i, loss in enumerate(losses) if loss is not None),
            default=(None, None),
        )[1]
        rows += [
            (opt, i, 2.5e-7 * 2**i, loss, loss is None, i == best_idx)
            for i, loss in enumerate(losses)
        ]
    return rows


def momentum_sweep(t):
    grid = [
        (rate, momentum)
        for rate in (2.5e-8, 2.5e-7)
        for momentum in (0.0, 0.5, 0.8, 0.9, 0.95)
        if t.flat
    ]
    final_weights = [
        train_final_weights(t.flat, "momentum", rate, momentum=momentum)
        for rate, momentum in grid
    ]
    return [
        (i + 1, *grid[i], *weights, mse(t.flat, weights))
        for i, weights in enumerate(final_weights)
    ]


def batch_size_sweep(t):
    sizes = (10, 100, 1000, 10_000) if t.flat else ()
    final_steps = {
        size: train(t.flat, "minibatch", 2.5e-7, blocks=math.ceil(len(t.flat) / size))[
            -1
        ]
        for size in sizes
    }
    return [
        (size, v.step, *v.weights, mse(t.flat, v.weights))
        for size, v in final_steps.items()
    ]


def cross_validate_rates(t):
    folds = group_by(t.vectors, lambda e: e.row_id % 10)
    if len(folds) < 2:
        return []
    rows = []
    for fold_id, test_set in folds.items():
        train_set = [e for e in t.vectors if e.row_id % 10 != fold_id]
        x, y = plain.as_arrays(train_set)
        for i in range(5):
            weights = np.zeros(12)
            for _ in range(20):
                weights -= 2.5e-7 * 4**i * 2 * (x @ weights - y) @ x / len(y)
            rows.append(
                (
                    i,
                    fold_id,
                    2.5e-7 * 4**i,
                    len(test_set),
                    mse(train_set, weights),
                    mse(test_set, weights),
                )
            )
    best_idx = min(
        range(5),
        key=lambda i: _nan_last(np.mean([row[-1] for row in rows if row[0] == i])),
    )
    return [(*row, row[0] == best_idx) for row in rows]


def least_squares_optimum(t):
    if not t.vectors:
        return []
    optimal = plain.least_squares(t.vectors)
    trained = train_final_weights(t.vectors, "batch", 2.5e-7, 20)
    min_loss = mse(t.vectors, optimal)
    min_loss = 0.0 if min_loss < 1e-12 * mse(t.vectors, np.zeros(12)) else min_loss
    return [
        (i + 1, optimal[i], trained[i], min_loss, mse(t.vectors, trained))
        for i in range(12)
    ]


def loss_surface(t):
    x, y = plain.as_arrays(t.flat)
    residuals = (
        (i, j, x @ [i / 20, j / 20] - y) for i in range(61) for j in range(61) if t.flat
    )
    return [(i, j, r @ r / len(y), *(2 * r @ x / len(y))) for i, j, r in residuals]


def stable_rate_limit(t):
    if not t.vectors:
        return []
    x, _ = plain.as_arrays(t.vectors)
    eigenvalues = np.linalg.svd(x, compute_uv=False) ** 2 / len(x)
    max_eig, min_eig = eigenvalues[0], eigenvalues[-1] if len(x) >= 12 else 0.0
    min_eig = 0.0 if min_eig < 1e-9 * max_eig else min_eig
    ratios = [
        a / b if b else None
        for a, b in ((max_eig, min_eig), (1, max_eig), (1, (x * x).sum(1).max()))
    ]
    return [(len(x), max_eig, min_eig, *ratios)]


def stable_rate_wide(t):
    if not t.wide:
        return []
    max_eig = np.linalg.norm(plain.as_arrays(t.wide)[0], 2) ** 2 / len(t.wide)
    return [(len(t.wide), max_eig, 1 / max_eig if max_eig else None)]


def largest_residuals(t):
    weights = train_final_weights(t.vectors, "sgd", 2.5e-7) if t.vectors else None
    scored = [
        (e.row_id, e.y, pred := plain.dot(e.x, weights), pred - e.y) for e in t.vectors
    ]
    return [
        (rank, *row)
        for rank, row in enumerate(
            sorted(scored, key=lambda r: (-abs(r[3]), r[0]))[:100], 1
        )
    ]


def source_error_report(t):
    weights = train_final_weights(t.flat, "batch", 1e-6, 10) if t.flat else None
    rows = []
    for source, examples in _group_by_source(t.flat).items():
        r = plain.residuals(examples, weights)
        labels = [e.y for e in examples]
        r2 = 1 - np.mean(r**2) / np.var(labels) if len(set(labels)) > 1 else None
        rows.append((source, len(r), r.mean(), np.abs(r).mean(), np.mean(r**2), r2))
    return rows


def daily_backtest(t):
    by_day = group_by(
        (e for e in t.flat if e.row["observed_at"]),
        lambda e: e.row["observed_at"].date(),
    )
    rows = []
    for day, test_set in by_day.items():
        prior_week = (
            e for lag in range(1, 8) for e in by_day.get(day - timedelta(lag), [])
        )
        if train_set := [e for e in prior_week if e.row["arrived_at"].date() < day]:
            weights = train_final_weights(train_set, "batch", 1e-6, 10)
            rows.append(
                (day, len(train_set), len(test_set), *weights, mse(test_set, weights))
            )
    return rows


def fit_batch_per_source(t):
    return [
        (source, len(rows), *train_final_weights(rows, "batch", 1e-6, 10))
        for source, rows in _group_by_source(t.flat).items()
    ]


def fit_normalized_per_source(t):
    return [
        (source, len(rows), *train_final_weights(rows, "normalized", 0.0025))
        for source, rows in _group_by_source(t.flat).items()
    ]


def best_optimizer_per_source(t):
    rows = []
    for source, examples in _group_by_source(t.flat).items():
        train_set, test_set = (
            [e for e in examples if (e.row_id % 10 == 0) == held_out]
            for held_out in (False, True)
        )
        if train_set and test_set:
            models = {
                opt: train_final_weights(train_set, opt, _RATES[opt])
                for opt in ("sgd", "momentum", "normalized")
            }
            loss, opt = min(
                (mse(test_set, weights), opt) for opt, weights in models.items()
            )
            rows.append(
                (source, len(train_set), len(test_set), opt, loss, *models[opt])
            )
    return rows


def warm_start_upsert(t):
    versions = sorted(
        t["start_weights"], key=lambda v: (v["valid_from"], v["state_id"])
    )
    states = {v["source_id"]: v for v in versions if is_finite_vector(v["weights"], 2)}
    by_source = _group_by_source(t.flat)
    rows = []
    for source in states.keys() | by_source.keys():
        state = states.get(source)
        weights = state["weights"] if state else [0.0, 0.0]
        velocity = (
            state["velocity"]
            if state and is_finite_vector(state["velocity"], 2)
            else [0.0, 0.0]
        )
        if batch := [
            e
            for e in by_source.get(source, [])
            if not state or e.row["arrived_at"] >= state["valid_from"]
        ]:
            (v,) = train(
                batch,
                "momentum",
                2.5e-7,
                epochs=1,
                blocks=1,
                weights=weights,
                memory=velocity,
            )
            rows.append(
                (
                    source,
                    "updated" if state else "inserted",
                    len(batch),
                    *v.weights,
                    *v.memory,
                )
            )
        elif state:
            rows.append((source, "kept", 0, *weights, *velocity))
    return rows


def run_configured_fits(t):
    def run_fit(run_id, optimizer, learning_rate, momentum, epochs, blocks):
        opt = (optimizer or "").strip(" ").lower()
        epochs, blocks, momentum = (
            d if v is None else v
            for v, d in ((epochs, 3), (blocks, 10), (momentum, 0.9))
        )
        is_valid = (
            are_finite(learning_rate)
            and learning_rate > 0
            and epochs > 0
            and blocks > 0
            and 0 <= momentum < 1
        )
        if opt not in ("batch", *_RATES) or not is_valid:
            return run_id, "invalid", None, None
        weights = (
            train_final_weights(t.flat, opt, learning_rate, epochs, blocks, momentum)
            if t.flat
            else [0.0, 0.0]
        )
        if are_finite(*weights) and max(map(abs, weights)) <= 1e12:
            return run_id, "done", *weights
        return run_id, "diverged", None, None

    return [run_fit(**config) for config in t["run_settings"]]


def resume_training(t):
    return [
        (s, e, block, 1 if (e, block) < (2, 4) else 2, *rest)
        for s, e, block, *rest in fit_momentum_vectors(t)
    ]


def refit_with_late_labels(t):
    updates = sorted(
        t["label_updates"],
        key=lambda update: (update["arrived_at"], update["update_id"]),
    )
    latest_labels = {update["row_id"]: update["w"] for update in updates}
    relabelled = (
        e._replace(y=latest_labels.get(e.row_id, e.y)) for e in t.observations
    )
    stages = {
        "before": t.flat,
        "after": [e for e in relabelled if are_finite(*e.x, e.y)],
    }
    models = {
        stage: train_final_weights(rows, "batch", 1e-6, 10)
        for stage, rows in stages.items()
        if rows
    }
    return [
        (stage, len(stages[stage]), *weights, mse(stages[stage], weights))
        for stage, weights in models.items()
    ]


def stream_batch_refit(t):
    weights, history, rows = None, [], []
    for day, batch in sorted(
        group_by(t.flat, lambda e: e.row["arrived_at"].date()).items()
    ):
        history += batch
        weights = train_final_weights(history, "batch", 1e-6, 10, weights=weights)
        rows.append((day, len(batch), len(history), *weights, mse(history, weights)))
    return rows


def stream_hourly_minibatch(t):
    weights, rows = [0.0, 0.0], []
    by_hour = group_by(
        t.flat, lambda e: e.row["arrived_at"].replace(minute=0, second=0, microsecond=0)
    )
    for hour, batch in sorted(by_hour.items()):
        loss = mse(batch, weights)
        weights = train_final_weights(batch, "batch", 2.5e-7, 1, weights=weights)
        rows.append((hour, len(batch), loss, *weights))
    return rows


def stream_sgd_per_source(t):
    rows = []
    for source, examples in _group_by_source(
        sorted(t.flat, key=lambda e: (e.row["arrived_at"], e.row_id))
    ).items():
        weights, squared_errors = [0.0, 0.0], []
        for example in examples:
            squared_errors.append((plain.dot(example.x, weights) - example.y) ** 2)
            weights = [
                w - 2.5e-7 * g
                for w, g in zip(weights, plain.gradient(example, weights))
            ]
        rows.append(
            (
                source,
                len(examples),
                examples[-1].row_id,
                *weights,
                np.mean(squared_errors),
            )
        )
    return rows

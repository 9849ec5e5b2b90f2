"""Incremental regressors trained from distributed statistics.

A model is trained step by step (UTC hours of label arrival by default).
Executors reduce each step's samples to small mergeable statistics; only those
reach the driver, which folds them into the model state.  Every learner works
on the same numeric sample layout (see ``samples``), so the prediction log of
the live loop and a replayed trip history train the same code.
"""

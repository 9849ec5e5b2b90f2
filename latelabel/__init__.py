"""Online learning on keyed event streams whose labels arrive late, on Spark.

Trip-duration prediction is the worked example: pick-ups are scored by several
models, every prediction is logged with the features it was made from, and once
the drop-off arrives the logged features are joined to the observed duration to
train the models and to measure their error.

Subpackages:

* ``sources``   - topic captures in the Kafka record layout, trip tables, the model table.
* ``functions`` - column expressions shared by the operators (decoding, time, features).
* ``operators`` - DataFrame -> DataFrame building blocks (events, features, labels, metrics).
* ``learners``  - scaler, linear, nearest-neighbour and tree regressors trained from
  distributed statistics.
* ``plans``     - whole jobs over a folder of tables: reports, training, scoring, backtest.
* ``streaming`` - Structured Streaming services that keep the same results current.
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Send this package's functions to Python workers by value.

    Functions used inside ``mapInPandas`` / ``applyInPandas`` then run on
    executors that do not have the package installed.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()

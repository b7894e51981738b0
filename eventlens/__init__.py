"""eventlens: event-analytics jobs as Spark DataFrame functions.

Every operator is a plain function from DataFrame(s) to DataFrame, so the same
code serves batch tables and (where the plan allows) Structured Streaming inputs.
The ``plans`` package wires the operators to the shop's raw tables; the
``streaming`` package runs the continuous forms with checkpointed state.
"""

__version__ = "0.1.0"

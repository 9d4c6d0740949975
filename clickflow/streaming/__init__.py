"""Structured Streaming jobs: landing, cleaning, relaying and event-time state over landed files.

Stateless jobs are plain checkpointed queries into file sinks (exactly once) or a Kafka
topic (at least once). Visits, hourly windows and carts (``events``) keep their state in Spark's own
store under a watermark. Resend de-duplication may not lose messages that come after the watermark,
so it runs each micro-batch through :class:`clickflow.streaming.state.EpochState`, whose versioned state
makes a replayed micro-batch recompute the same output.
"""

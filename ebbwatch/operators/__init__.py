"""DataFrame-to-DataFrame transformations.

By convention, `log` is the raw event log, with a string `user_id`, and `events` is the output of
`cleaning.prepare_events`, with an integer `user_id` and a `churn` flag.
"""

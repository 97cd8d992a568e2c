"""DataFrame-to-DataFrame operators: validation, window counts, rankings,
order-dependent building blocks, and the detectors and matchers of each area."""

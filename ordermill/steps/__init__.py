"""Individual steps of the publishing jobs, for inspecting or building on a metric."""

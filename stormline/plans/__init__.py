"""Query plans: each query as a function of decoded frames, and its stored-table job."""

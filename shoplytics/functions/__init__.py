"""Column expressions shared by the operators: strict JSON, wall-clock dates
and small statistics helpers."""

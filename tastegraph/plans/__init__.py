"""End-to-end plans that chain operators into the documented evaluation workload."""

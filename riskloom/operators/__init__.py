"""Domain-agnostic DataFrame operators that scale to large, skewed inputs."""

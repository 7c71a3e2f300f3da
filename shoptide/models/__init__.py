"""Models trained on the visit log and the message stream. Training and scoring are both distributed."""

"""Train a pit stop model on completed races and generate advice for race states."""

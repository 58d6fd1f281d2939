"""What every job needs from its surroundings: a session, threads, files and scratch space."""

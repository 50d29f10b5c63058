SELECT leader_letter, n_successful, n_operations, success_share FROM team_leader

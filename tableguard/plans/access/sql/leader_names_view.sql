SELECT leader_letter FROM team_leader

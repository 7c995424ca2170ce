SELECT account_id, points_board_member FROM ${score_components}

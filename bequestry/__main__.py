from bequestry.cli import main

main()
